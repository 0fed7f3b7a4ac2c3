WITH details AS (
    SELECT (doc ->> 'id')::BIGINT AS team_id, doc ->> 'name',
           if((doc -> 'shortName') IS NULL, '', doc ->> 'shortName'),
           if((doc -> 'tla') IS NULL, '', doc ->> 'tla'),
           if((doc -> '$.area.name') IS NULL, '', doc ->> '$.area.name'),
           (doc ->> 'founded')::INT,
           if((doc -> 'venue') IS NULL, '', doc ->> 'venue'),
           if((doc -> 'clubColors') IS NULL, '', doc ->> 'clubColors'),
           if((doc -> 'website') IS NULL, '', doc ->> 'website'),
           run_at
    FROM {{parsed_lookups}}
    WHERE starts_with(endpoint, 'teams/') AND team_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY team_id ORDER BY run_at DESC, endpoint DESC) = 1
)
SELECT * EXCLUDE (incoming),
       CASE WHEN NOT incoming THEN 'kept' WHEN count(*) OVER w = 1 THEN 'inserted' ELSE 'replaced' END AS action
FROM (SELECT *, false AS incoming FROM dim_teams UNION ALL SELECT *, true FROM details)
WINDOW w AS (PARTITION BY team_id)
QUALIFY row_number() OVER (w ORDER BY loaded_at DESC, incoming) = 1
