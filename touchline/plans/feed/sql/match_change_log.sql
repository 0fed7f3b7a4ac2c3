WITH sightings AS (
    FROM {{flatten_matches}}
    WHERE match_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY match_id, loaded_at ORDER BY competition_code, entry_no) = 1
), cells AS (
    SELECT match_id, loaded_at AS run_at,
           unnest(['status', 'utc_date', 'home_score_fulltime', 'away_score_fulltime']) AS field,
           unnest([status, utc_date, home_score_fulltime::TEXT, away_score_fulltime::TEXT]) AS new_value
    FROM sightings
)
SELECT match_id, run_at, field, lag(new_value) OVER w AS old_value, new_value, lag(run_at) OVER w AS previous_run_at
FROM cells
WINDOW w AS (PARTITION BY match_id, field ORDER BY run_at)
QUALIFY previous_run_at IS NOT NULL AND old_value IS DISTINCT FROM new_value
