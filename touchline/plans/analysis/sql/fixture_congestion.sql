SELECT match_id, team_id, match_date, points,
       (match_date - lag(match_date) OVER (PARTITION BY team_id ORDER BY match_date, match_id))::INT AS rest_days,
       count(*) OVER (PARTITION BY team_id ORDER BY match_date
                      RANGE BETWEEN INTERVAL 14 DAYS PRECEDING AND INTERVAL 1 DAY PRECEDING) AS matches_last_14_days
FROM {{results_by_team}}
WHERE match_date IS NOT NULL
