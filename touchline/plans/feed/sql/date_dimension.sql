SELECT DISTINCT competition_code, year * 10000::BIGINT + month * 100 + day AS date_id, match_date AS full_date,
       day, month, year, day_of_week, matchday
FROM {{flatten_matches}}
WHERE match_date IS NOT NULL
