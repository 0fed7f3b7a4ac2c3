WITH sightings AS (
    SELECT endpoint, run_at, unnest(list) AS c, generate_subscripts(list, 1) AS place
    FROM (SELECT *, json_extract(doc, '$.competitions[*]') AS list FROM {{parsed_lookups}})
    WHERE endpoint = 'competitions'
    UNION ALL
    SELECT endpoint, run_at, doc, 1 FROM {{parsed_lookups}} WHERE starts_with(endpoint, 'competitions/')
)
SELECT competition_id, c ->> 'code' AS code, c ->> 'name' AS competition_name, c ->> '$.area.name' AS country,
       count(*) OVER w AS sightings, min(run_at) OVER w AS first_seen, max(run_at) OVER w AS last_seen
FROM (SELECT *, (c ->> 'id')::BIGINT AS competition_id FROM sightings)
WHERE competition_id IS NOT NULL
WINDOW w AS (PARTITION BY competition_id)
QUALIFY row_number() OVER (w ORDER BY run_at DESC, endpoint DESC, place) = 1
