WITH days AS (
    SELECT competition_id, season_id, team_id, loaded_at::DATE AS snapshot_date, position, points
    FROM standings_snapshot
    WHERE standing_type = 'TOTAL' AND competition_id IS NOT NULL AND season_id IS NOT NULL AND position >= 1
    QUALIFY row_number() OVER (
        PARTITION BY competition_id, season_id, team_id, snapshot_date ORDER BY loaded_at DESC, id DESC) = 1
)
SELECT *, lag(snapshot_date) OVER w AS previous_date, lag(position) OVER w - position::BIGINT AS places_gained,
       points::BIGINT - lag(points) OVER w AS points_gained
FROM days
WINDOW w AS (PARTITION BY competition_id, season_id, team_id ORDER BY snapshot_date)
