WITH sizes AS (
    SELECT 'dim_teams' AS table_name, count(*) AS row_count, min(#1) AS min_key, max(#1) AS max_key FROM dim_teams
    UNION ALL SELECT 'dim_dates', count(*), min(#1), max(#1) FROM dim_dates
    UNION ALL SELECT 'fact_matches', count(*), min(#1), max(#1) FROM fact_matches
    UNION ALL SELECT 'standings_snapshot', count(*), min(#1), max(#1) FROM standings_snapshot
    UNION ALL SELECT 'dim_scorers', count(*), min(#1), max(#1) FROM dim_scorers
)
SELECT table_name, string_agg(column_name, ',' ORDER BY ordinal_position) AS column_names, row_count, min_key, max_key
FROM sizes JOIN information_schema.columns USING (table_name)
GROUP BY ALL
