WITH seasons AS (
    SELECT competition_id, season_id,
           (row_number() OVER (PARTITION BY competition_id ORDER BY min(match_date) NULLS LAST, season_id))::INT AS season_no
    FROM {{season_results}}
    GROUP BY competition_id, season_id
), rates AS (
    SELECT competition_id, season_id, team_id, season_no, count(*) AS played, avg(points) AS points_per_match
    FROM {{season_results}} JOIN seasons USING (competition_id, season_id)
    GROUP BY ALL
)
SELECT a.*, b.points_per_match AS previous_points_per_match, a.points_per_match - b.points_per_match AS change
FROM rates a
LEFT JOIN rates b ON b.competition_id = a.competition_id AND b.team_id = a.team_id AND b.season_no = a.season_no - 1
