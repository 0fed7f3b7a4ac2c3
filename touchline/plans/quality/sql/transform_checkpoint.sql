SELECT dataset, competition_code, run_at, coalesce(c.row_count, 0) AS row_count, coalesce(c.null_ids, 0) AS null_ids,
       CASE WHEN c.row_count IS NULL THEN 'no_rows' WHEN c.null_ids > 0 THEN 'null_id' ELSE 'ok' END AS verdict
FROM {{parsed_responses}} LEFT JOIN {{entry_counts}} c USING (dataset, competition_code, run_at)
WHERE records > 0
