SELECT competition_id, season_id, team_id, count(*) AS matches, count(*) FILTER (lead > 0) AS led,
       count(*) FILTER (lead < 0) AS trailed, count(*) FILTER (lead < 0 AND result = 'W') AS comeback_wins,
       count(*) FILTER (lead > 0 AND result <> 'W') AS leads_lost,
       sum(if(lead < 0, points, 0))::BIGINT AS points_recovered,
       sum(if(lead > 0, 3 - points, 0))::BIGINT AS points_dropped
FROM (
    SELECT *, if(venue = 'HOME', 1, -1) * (home_score_halftime::BIGINT - away_score_halftime) AS lead
    FROM {{season_results}}
)
WHERE lead IS NOT NULL
GROUP BY ALL
