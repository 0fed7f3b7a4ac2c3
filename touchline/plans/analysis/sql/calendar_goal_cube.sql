SELECT grouping(d.year, d.month, d.day_of_week)::INT AS rolled_up, d.year, d.month, d.day_of_week, count(*) AS matches,
       sum(home_goals + away_goals)::BIGINT AS goals, goals / matches AS goals_per_match
FROM {{played_matches}} LEFT JOIN dim_dates d ON d.full_date = match_date
GROUP BY CUBE (d.year, d.month, d.day_of_week)
HAVING matches > 0
