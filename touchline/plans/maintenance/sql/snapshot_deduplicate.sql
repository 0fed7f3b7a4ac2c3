WITH snapshots AS (
    SELECT 'standings_snapshot' AS table_name, id, competition_id, loaded_at,
           json_array(*COLUMNS(* EXCLUDE (id))) AS content
    FROM standings_snapshot
    UNION ALL
    SELECT 'dim_scorers', id, competition_id, loaded_at, json_array(*COLUMNS(* EXCLUDE (id))) FROM dim_scorers
)
SELECT table_name, id, competition_id, loaded_at::DATE AS load_date,
       CASE WHEN loaded_at > min(loaded_at) OVER (PARTITION BY table_name, competition_id, load_date) THEN 'later_load'
            WHEN id > min(id) OVER (PARTITION BY table_name, content) THEN 'repeated_entry' END AS reason
FROM snapshots
WHERE competition_id <> 0
QUALIFY reason IS NOT NULL
