SELECT competition_id, season_id, count(*) AS teams, avg(played) AS matches_per_team,
       max(share) AS best_share, min(share) AS worst_share, stddev_pop(share) AS spread,
       sqrt(avg(0.25::DOUBLE / played)) AS chance_spread, spread / chance_spread AS imbalance
FROM (SELECT *, (won + draw / 2) / played AS share FROM {{derive_standings}})
GROUP BY competition_id, season_id
