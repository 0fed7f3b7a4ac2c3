SELECT dataset, date_trunc('hour', run_at) AS window_start, count(*) AS responses,
       count(*) FILTER (records = 0) AS failed, count(*) - count(body) AS no_answer, sum(records)::BIGINT AS records
FROM {{parsed_responses}}
GROUP BY ALL
