SELECT competition_id, season_id, team_id,
       count(*) FILTER (h) AS home_played, count(*) FILTER (h AND result = 'W') AS home_won,
       count(*) FILTER (h AND result = 'D') AS home_draw, count(*) FILTER (h AND result = 'L') AS home_lost,
       sum(if(h, goals_for, 0))::BIGINT AS home_goals_for, sum(if(h, goals_against, 0))::BIGINT AS home_goals_against,
       sum(if(h, points, 0))::BIGINT AS home_points,
       count(*) FILTER (a) AS away_played, count(*) FILTER (a AND result = 'W') AS away_won,
       count(*) FILTER (a AND result = 'D') AS away_draw, count(*) FILTER (a AND result = 'L') AS away_lost,
       sum(if(a, goals_for, 0))::BIGINT AS away_goals_for, sum(if(a, goals_against, 0))::BIGINT AS away_goals_against,
       sum(if(a, points, 0))::BIGINT AS away_points,
       avg(points) FILTER (h) - avg(points) FILTER (a) AS home_advantage
FROM (SELECT *, venue = 'HOME' AS h, venue = 'AWAY' AS a FROM {{season_results}})
GROUP BY ALL
