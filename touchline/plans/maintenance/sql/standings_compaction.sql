WITH islands AS (
    SELECT *,
           row_number() OVER (PARTITION BY competition_id, season_id, standing_type, team_id ORDER BY loaded_at, id) AS n,
           n - row_number() OVER (
               PARTITION BY competition_id, season_id, standing_type, team_id,
                            position, played_games, goals_for, goals_against, points
               ORDER BY loaded_at, id) AS island
    FROM standings_snapshot
), periods AS (
    SELECT arg_min(id, n) AS first_id, competition_id, season_id, standing_type, team_id,
           position, played_games, goals_for, goals_against, points, min(loaded_at) AS valid_from,
           island, count(*) AS row_count
    FROM islands
    GROUP BY ALL
)
SELECT * EXCLUDE (island, row_count),
       lead(valid_from) OVER (
           PARTITION BY competition_id, season_id, standing_type, team_id ORDER BY valid_from, first_id) AS valid_to,
       row_count
FROM periods
