SELECT dataset, field,
       count(*) FILTER (json_type(e -> field) <> 'NULL') AS filled,
       count(*) FILTER (json_type(e -> field) = 'NULL') AS explicit_null,
       max(entries) - count(*) AS absent, min(run_at) AS first_seen, max(run_at) AS last_seen
FROM (
    SELECT *, unnest(json_keys(e)) AS field
    FROM (SELECT dataset, run_at, e, count(*) OVER (PARTITION BY dataset) AS entries FROM {{raw_entries}})
)
GROUP BY ALL
