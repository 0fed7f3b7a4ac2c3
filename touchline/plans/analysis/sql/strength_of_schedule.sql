WITH sides AS (
    SELECT competition_id, season_id, team_id, opponent_id, points FROM {{season_results}}
    UNION ALL
    SELECT competition_id, season_id, unnest([home_team_id, away_team_id]), unnest([away_team_id, home_team_id]), NULL
    FROM fact_matches
    WHERE status IN ('SCHEDULED', 'TIMED', 'POSTPONED') AND home_team_id <> away_team_id
      AND competition_id IS NOT NULL AND season_id IS NOT NULL
), strengths AS (
    SELECT competition_id, season_id, team_id AS opponent_id, avg(points) AS strength FROM sides GROUP BY ALL
)
SELECT competition_id, season_id, team_id, count(s.points) AS played, count(*) - count(s.points) AS remaining,
       coalesce(sum(s.points), 0)::BIGINT AS points, sum(coalesce(s.points, 3))::BIGINT AS max_points,
       avg(strength) FILTER (s.points IS NOT NULL) AS past_strength,
       avg(strength) FILTER (s.points IS NULL) AS remaining_strength
FROM sides s LEFT JOIN strengths USING (competition_id, season_id, opponent_id)
GROUP BY ALL
