WITH requests AS (
    SELECT competition_code, loaded_at
    FROM {{valid_responses}} v JOIN raw_matches r USING (competition_code)
    WHERE v.dataset = 'matches' AND r.run_at = v.loaded_at AND r.season IS NOT NULL
    QUALIFY loaded_at = max(loaded_at) OVER (PARTITION BY competition_code, season)
), reloaded AS (
    SELECT * EXCLUDE (competition_code, entry_no)
    FROM {{flatten_matches}} SEMI JOIN requests USING (competition_code, loaded_at)
    QUALIFY row_number() OVER (PARTITION BY match_id ORDER BY loaded_at DESC, competition_code DESC, entry_no) = 1
)
SELECT *, false AS backfilled FROM fact_matches f
WHERE match_id NOT IN (SELECT match_id FROM reloaded)
  AND NOT EXISTS (FROM reloaded r WHERE r.competition_id = f.competition_id AND r.season_id = f.season_id)
UNION ALL
SELECT *, true FROM reloaded
