SELECT dataset, competition_code, run_at,
       CASE WHEN doc IS NULL THEN 'not_object'
            WHEN (doc -> dataset) IS NULL THEN 'missing_key'
            WHEN records = 0 THEN 'empty_list'
            ELSE 'ok' END AS verdict,
       records::INT AS records
FROM {{parsed_responses}}
