SELECT *, matches / sum(matches) OVER (PARTITION BY competition_id) AS share,
       sum(matches) OVER (PARTITION BY home_goals, away_goals) / sum(matches) OVER () AS overall_share,
       (rank() OVER (PARTITION BY competition_id ORDER BY matches DESC))::INT AS frequency_rank
FROM (
    SELECT competition_id, home_score_fulltime AS home_goals, away_score_fulltime AS away_goals, count(*) AS matches
    FROM {{played_matches}}
    GROUP BY ALL
)
