WITH days AS (
    SELECT competition_id, season_id, player_id, loaded_at::DATE AS snapshot_date, team_id, goals,
           coalesce(assists, 0)::BIGINT AS assists
    FROM dim_scorers
    WHERE competition_id IS NOT NULL AND season_id IS NOT NULL AND goals IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY competition_id, season_id, player_id, snapshot_date ORDER BY loaded_at DESC, id DESC) = 1
)
SELECT * EXCLUDE (assists), lag(snapshot_date) OVER w AS previous_date,
       goals::BIGINT - lag(goals) OVER w AS goals_added, assists - lag(assists) OVER w AS assists_added
FROM days
WINDOW w AS (PARTITION BY competition_id, season_id, player_id ORDER BY snapshot_date)
