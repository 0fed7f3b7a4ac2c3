WITH lines AS (
    SELECT competition_id, season_id, team_id, count(*) AS played, count(*) FILTER (result = 'W') AS won,
           count(*) FILTER (result = 'D') AS draw, count(*) FILTER (result = 'L') AS lost,
           sum(goals_for)::BIGINT AS goals_for, sum(goals_against)::BIGINT AS goals_against,
           sum(goals_for - goals_against)::BIGINT AS goal_difference, sum(points)::BIGINT AS points
    FROM {{season_results}}
    GROUP BY ALL
)
SELECT competition_id, season_id, team_id,
       (row_number() OVER (PARTITION BY competition_id, season_id
                           ORDER BY points DESC, goal_difference DESC, goals_for DESC, team_id))::INT AS position,
       played, won, draw, lost, goals_for, goals_against, goal_difference, points
FROM lines
