SELECT *, false AS is_new FROM fact_matches
UNION ALL
SELECT * EXCLUDE (competition_code, entry_no), true
FROM {{valid_matches}} ANTI JOIN fact_matches USING (match_id)
QUALIFY row_number() OVER (PARTITION BY match_id ORDER BY loaded_at, competition_code, entry_no) = 1
