WITH newest AS (
    FROM standings_snapshot
    WHERE standing_type = 'TOTAL' AND competition_id IS NOT NULL AND season_id IS NOT NULL
    QUALIFY loaded_at = max(loaded_at) OVER (PARTITION BY competition_id, season_id)
), stated AS (
    FROM newest QUALIFY id = max(id) OVER (PARTITION BY competition_id, season_id, team_id)
), derived AS (
    SELECT competition_id, season_id, team_id, count(*) AS played,
           sum(goals_for - goals_against)::BIGINT AS goal_difference, sum(points)::BIGINT AS points
    FROM {{season_results}}
    JOIN (SELECT DISTINCT competition_id, season_id, loaded_at AS cutoff FROM stated) USING (competition_id, season_id)
    WHERE match_timestamp < cutoff
    GROUP BY ALL
)
SELECT competition_id, season_id, team_id,
       CASE WHEN s.id IS NULL THEN 'only_derived' WHEN d.played IS NULL THEN 'only_stated' ELSE 'differs' END AS finding,
       s.played_games::BIGINT AS stated_played, d.played AS derived_played,
       s.goal_difference::BIGINT AS stated_goal_difference, d.goal_difference AS derived_goal_difference,
       s.points::BIGINT AS stated_points, d.points AS derived_points
FROM stated s FULL JOIN derived d USING (competition_id, season_id, team_id)
WHERE (s.played_games = d.played AND s.goal_difference = d.goal_difference AND s.points = d.points) IS NOT TRUE
  AND (s.played_games = 0 AND d.played IS NULL) IS NOT TRUE
