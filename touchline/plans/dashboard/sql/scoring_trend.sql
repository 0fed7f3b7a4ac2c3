WITH matchdays AS (
    SELECT competition_id, season_id, matchday, count(*) AS matches, sum(home_goals + away_goals)::BIGINT AS goals
    FROM {{played_matches}}
    GROUP BY ALL
)
SELECT competition_id, season_id, a.matchday, a.matches, a.goals, a.goals / a.matches AS goals_per_match,
       sum(b.goals) FILTER (a.matchday::BIGINT - b.matchday <= 4)
           / sum(b.matches) FILTER (a.matchday::BIGINT - b.matchday <= 4) AS moving_average,
       sum(b.goals) / sum(b.matches) AS season_average
FROM matchdays a JOIN matchdays b USING (competition_id, season_id)
WHERE b.matchday <= a.matchday
GROUP BY ALL
