SELECT t.country, o.country AS opponent_country, count(DISTINCT t.team_id) AS teams, count(*) AS played,
       count(*) FILTER (result = 'W') AS won, count(*) FILTER (result = 'D') AS draw,
       count(*) FILTER (result = 'L') AS lost, sum(goals_for)::BIGINT AS goals_for,
       sum(goals_against)::BIGINT AS goals_against, avg(points) AS points_per_match
FROM {{results_by_team}} r
JOIN dim_teams t ON t.team_id = r.team_id
JOIN dim_teams o ON o.team_id = r.opponent_id
WHERE t.country <> '' AND o.country <> '' AND t.country <> o.country
GROUP BY ALL
