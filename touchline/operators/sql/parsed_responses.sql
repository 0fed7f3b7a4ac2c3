-- Each distinct response. doc is null unless the body is a JSON object.
SELECT *, coalesce(json_array_length(doc -> dataset), 0) AS records
FROM (
    SELECT *, CASE WHEN json_type(try_cast(body AS JSON)) = 'OBJECT' THEN try_cast(body AS JSON) END AS doc
    FROM (
        SELECT 'teams' AS dataset, competition_code, run_at, NULL::INT AS season, body FROM raw_teams
        UNION SELECT 'matches', competition_code, run_at, season, body FROM raw_matches
        UNION SELECT 'standings', competition_code, run_at, NULL, body FROM raw_standings
        UNION SELECT 'scorers', competition_code, run_at, NULL, body FROM raw_scorers
    )
)
