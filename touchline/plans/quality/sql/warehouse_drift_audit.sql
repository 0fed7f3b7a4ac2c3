WITH newest_teams AS (
    SELECT * EXCLUDE (competition_code, entry_no)
    FROM {{valid_teams}}
    QUALIFY row_number() OVER (PARTITION BY team_id ORDER BY loaded_at DESC, competition_code DESC, entry_no) = 1
), pairs AS (
    SELECT 'dim_teams' AS table_name, e.team_id AS key_id, e.loaded_at AS run_at, s.loaded_at AS stored_at,
           to_json(s) AS stored_row, to_json(e) AS feed_row
    FROM newest_teams e LEFT JOIN dim_teams s ON s.team_id = e.team_id
    UNION ALL
    SELECT 'fact_matches', e.match_id, e.loaded_at, s.loaded_at, to_json(s), to_json(e)
    FROM {{newest_matches}} e LEFT JOIN fact_matches s ON s.match_id = e.match_id
)
SELECT table_name, key_id, column_name, 'differs' AS finding, stored_row ->> column_name AS stored_value,
       feed_row ->> column_name AS feed_value, run_at
FROM (SELECT *, unnest(json_keys(feed_row)) AS column_name FROM pairs WHERE stored_at < run_at)
WHERE stored_value IS DISTINCT FROM feed_value
  AND column_name NOT IN ('loaded_at', 'match_date', 'match_timestamp', 'day', 'month', 'year', 'day_of_week')
UNION ALL
SELECT table_name, key_id, NULL, 'missing', NULL, NULL, run_at FROM pairs WHERE stored_at IS NULL
