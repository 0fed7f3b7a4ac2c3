SELECT CASE grouping(competition_id, season_id) WHEN 0 THEN 'season' WHEN 1 THEN 'competition' ELSE 'all' END AS level,
       competition_id, season_id, count(DISTINCT match_id) AS matches, count(DISTINCT team_id) AS teams,
       sum(goals_for)::BIGINT AS goals, goals / matches AS goals_per_match,
       avg((home_goals > away_goals)::INT) AS home_win_share, avg((home_goals = away_goals)::INT) AS draw_share,
       avg((home_goals < away_goals)::INT) AS away_win_share
FROM {{results_by_team}}
GROUP BY ROLLUP (competition_id, season_id)
HAVING matches > 0
