-- "->" is SQL null only for an absent key, and "->>" also for an explicit null.
SELECT competition_code, entry_no::INT AS entry_no,
       (e ->> 'id')::BIGINT AS team_id,
       e ->> 'name' AS team_name,
       if((e -> 'shortName') IS NULL, '', e ->> 'shortName') AS short_name,
       if((e -> 'tla') IS NULL, '', e ->> 'tla') AS tla,
       if((e -> '$.area.name') IS NULL, '', e ->> '$.area.name') AS country,
       (e ->> 'founded')::INT AS founded,
       if((e -> 'venue') IS NULL, '', e ->> 'venue') AS stadium,
       if((e -> 'clubColors') IS NULL, '', e ->> 'clubColors') AS club_colors,
       if((e -> 'website') IS NULL, '', e ->> 'website') AS website,
       run_at AS loaded_at
FROM {{raw_entries}}
WHERE dataset = 'teams'
