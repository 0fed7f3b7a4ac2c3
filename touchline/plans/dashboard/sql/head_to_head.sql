SELECT team_id AS team_a_id, opponent_id AS team_b_id, count(*) AS meetings, count(*) FILTER (result = 'W') AS a_wins,
       count(*) FILTER (result = 'D') AS draws, count(*) FILTER (result = 'L') AS b_wins,
       sum(goals_for)::BIGINT AS a_goals, sum(goals_against)::BIGINT AS b_goals, max(match_date) AS last_match_date
FROM {{results_by_team}}
WHERE team_id < opponent_id
GROUP BY ALL
