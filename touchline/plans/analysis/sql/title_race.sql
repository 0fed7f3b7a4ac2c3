WITH compared AS (
    SELECT *, points + 3 * remaining AS max_points, max(points) OVER season AS top_points
    FROM {{season_progress}}
    WINDOW season AS (PARTITION BY competition_id, season_id)
    QUALIFY max(remaining) OVER season > 0
)
SELECT competition_id, season_id, team_id, points, remaining, max_points, top_points - points AS points_behind,
       count(*) FILTER (max_points >= top_points) OVER (PARTITION BY competition_id, season_id) AS contenders,
       CASE WHEN max_points < top_points THEN 'out' WHEN contenders = 1 THEN 'champion' ELSE 'contender' END AS state
FROM compared
