SELECT competition_code, count(*) AS entries, count(*) - count(utc_date) AS missing, count(match_date) AS valid,
       count(utc_date) - count(match_date) AS invalid,
       count(*) FILTER (match_date <> match_timestamp::DATE) AS shifted,
       min(match_date) AS first_date, max(match_date) AS last_date
FROM {{flatten_matches}}
GROUP BY ALL
