WITH days AS (
    SELECT 'standings_snapshot' AS table_name, competition_id, season_id, loaded_at::DATE AS day FROM standings_snapshot
    UNION
    SELECT 'dim_scorers', competition_id, season_id, loaded_at::DATE FROM dim_scorers
)
SELECT table_name, competition_id, season_id, a.day + 1 AS gap_start, min(b.day) - 1 AS gap_end,
       (min(b.day) - a.day - 1)::INT AS missing_days
FROM days a JOIN days b USING (table_name, competition_id, season_id)
WHERE b.day > a.day
GROUP BY table_name, competition_id, season_id, a.day
HAVING missing_days > 0
