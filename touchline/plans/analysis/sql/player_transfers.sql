WITH days AS (
    SELECT *, loaded_at::DATE AS snapshot_date
    FROM dim_scorers
    WHERE competition_id IS NOT NULL AND season_id IS NOT NULL AND team_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY competition_id, season_id, player_id, snapshot_date ORDER BY loaded_at DESC, id DESC) = 1
)
SELECT competition_id, season_id, player_id, player_name,
       lag(team_id) OVER campaign AS old_team_id, team_id AS new_team_id,
       lag(snapshot_date) OVER campaign AS last_day_with_old, snapshot_date AS first_day_with_new,
       lag(goals) OVER campaign AS goals_before_move
FROM days
WINDOW campaign AS (PARTITION BY competition_id, season_id, player_id ORDER BY snapshot_date)
QUALIFY old_team_id <> new_team_id
