SELECT dataset, competition_code, count(*) AS documents, sum(records)::BIGINT AS records, max(run_at) AS last_run_at
FROM {{parsed_responses}}
WHERE records > 0
GROUP BY ALL
