WITH campaigns AS (
    FROM dim_scorers
    WHERE competition_id IS NOT NULL AND season_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY player_id, competition_id, season_id ORDER BY loaded_at DESC, id DESC) = 1
), players AS (
    SELECT player_id, last(player_name ORDER BY loaded_at, id) AS player_name,
           last(nationality ORDER BY loaded_at, id) AS nationality, count(*) AS campaigns,
           count(DISTINCT competition_id) AS competitions, count(DISTINCT team_id) AS teams,
           coalesce(sum(goals), 0)::BIGINT AS goals, coalesce(sum(assists), 0)::BIGINT AS assists,
           coalesce(sum(penalties), 0)::BIGINT AS penalties, coalesce(sum(played_matches), 0)::BIGINT AS played_matches
    FROM campaigns
    GROUP BY player_id
)
SELECT *, rank() OVER (ORDER BY goals DESC) AS all_time_rank FROM players
