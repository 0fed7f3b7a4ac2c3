SELECT * EXCLUDE (incoming),
       CASE WHEN NOT incoming THEN 'kept' WHEN count(*) OVER w = 1 THEN 'inserted' ELSE 'replaced' END AS action
FROM (SELECT *, false AS incoming FROM fact_matches UNION ALL SELECT *, true FROM {{newest_matches}})
WINDOW w AS (PARTITION BY match_id)
QUALIFY row_number() OVER (w ORDER BY loaded_at DESC, incoming) = 1
