SELECT * EXCLUDE (competition_code, entry_no)
FROM {{valid_matches}}
QUALIFY row_number() OVER (PARTITION BY match_id ORDER BY loaded_at DESC, competition_code DESC, entry_no) = 1
