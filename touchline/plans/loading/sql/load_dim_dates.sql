SELECT *, false AS is_new FROM dim_dates
UNION ALL
SELECT date_id, match_date, day, month, year, day_of_week, matchday, true
FROM (SELECT *, year * 10000 + month * 100 + day AS date_id FROM {{valid_matches}} WHERE match_date IS NOT NULL)
ANTI JOIN dim_dates USING (date_id)
QUALIFY row_number() OVER (PARTITION BY date_id ORDER BY loaded_at, competition_code, entry_no) = 1
