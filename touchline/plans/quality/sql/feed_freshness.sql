WITH verdicts AS (
    SELECT dataset, competition_code, run_at, coalesce(t.verdict, e.verdict) AS verdict
    FROM {{extract_checkpoint}} e LEFT JOIN {{transform_checkpoint}} t USING (dataset, competition_code, run_at)
), wanted AS (
    SELECT *, unnest(['teams', 'matches', 'standings', 'scorers']) AS dataset, unnest([1, 2, 3, 4]) AS place
    FROM (SELECT DISTINCT competition_code, run_at FROM verdicts)
), pulls AS (
    SELECT competition_code, run_at,
           string_agg(dataset || ': ' || nullif(coalesce(verdict, 'no_response'), 'ok'), ', ' ORDER BY place) AS fault
    FROM wanted LEFT JOIN verdicts USING (dataset, competition_code, run_at)
    GROUP BY ALL
), dated AS (
    SELECT *, max(run_at) FILTER (fault IS NULL) OVER (PARTITION BY competition_code) AS last_passed_at,
           max(run_at) OVER () AS newest_run
    FROM pulls
)
SELECT competition_code, count(*) AS pulls, count(fault) AS failed, max(run_at) AS last_run_at,
       last(fault ORDER BY run_at) AS last_run_fault, last_passed_at,
       count(*) FILTER (last_passed_at IS NULL OR run_at > last_passed_at) AS failed_since,
       (epoch_us(newest_run) - epoch_us(last_passed_at)) // 3600000000 AS hours_behind
FROM dated
GROUP BY competition_code, last_passed_at, newest_run
