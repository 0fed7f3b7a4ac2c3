SELECT DISTINCT endpoint, run_at, try_cast(body AS JSON) AS doc
FROM raw_lookups
WHERE json_type(try_cast(body AS JSON)) = 'OBJECT'
