WITH coming AS (
    SELECT match_id, home_team_id, away_team_id
    FROM fact_matches
    WHERE status IN ('SCHEDULED', 'TIMED') AND home_team_id <> away_team_id
), records AS (
    SELECT team_id, opponent_id, count(*) AS matches, sum(points) AS points FROM {{results_by_team}} GROUP BY ALL
), shared AS (
    SELECT match_id, h.matches AS hm, h.points AS hp, a.matches AS am, a.points AS ap
    FROM coming
    JOIN records h ON h.team_id = home_team_id
    JOIN records a ON a.team_id = away_team_id AND a.opponent_id = h.opponent_id
)
SELECT match_id, home_team_id, away_team_id, count(hm) AS common_opponents,
       coalesce(sum(hm), 0)::BIGINT AS home_matches, coalesce(sum(hp), 0)::BIGINT AS home_points,
       coalesce(sum(am), 0)::BIGINT AS away_matches, coalesce(sum(ap), 0)::BIGINT AS away_points
FROM coming LEFT JOIN shared USING (match_id)
GROUP BY ALL
