SELECT dataset, competition_code, run_at, count(*) AS row_count,
       count(*) FILTER (CASE dataset
           WHEN 'standings' THEN json_type(e, '$.team.id') = 'NULL'
           WHEN 'scorers' THEN (e ->> '$.player.id') IS NULL
           ELSE (e ->> 'id') IS NULL END) AS null_ids
FROM {{raw_entries}}
GROUP BY ALL
