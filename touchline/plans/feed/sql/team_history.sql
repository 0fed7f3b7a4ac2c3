WITH sightings AS (
    SELECT team_id, loaded_at,
           struct_pack(team_name, short_name, tla, country, founded, stadium, club_colors, website) AS attributes
    FROM {{flatten_teams}}
    WHERE team_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY team_id, loaded_at ORDER BY competition_code, entry_no) = 1
), starts AS (
    FROM sightings QUALIFY attributes IS DISTINCT FROM lag(attributes) OVER (PARTITION BY team_id ORDER BY loaded_at)
)
SELECT team_id, (row_number() OVER w)::INT AS version, attributes.*, loaded_at AS valid_from,
       lead(loaded_at) OVER w AS valid_to
FROM starts
WINDOW w AS (PARTITION BY team_id ORDER BY loaded_at)
