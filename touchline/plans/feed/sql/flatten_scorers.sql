SELECT competition_code, entry_no::INT AS entry_no,
       (competition ->> 'id')::BIGINT AS competition_id,
       if((competition -> 'name') IS NULL, '', competition ->> 'name') AS competition_name,
       (season ->> 'id')::BIGINT AS season_id,
       (e ->> '$.player.id')::BIGINT AS player_id,
       if((e -> '$.player.name') IS NULL, '', e ->> '$.player.name') AS player_name,
       if((e -> '$.player.nationality') IS NULL, '', e ->> '$.player.nationality') AS nationality,
       (e ->> '$.team.id')::BIGINT AS team_id,
       if((e -> '$.team.name') IS NULL, '', e ->> '$.team.name') AS team_name,
       (e ->> 'goals')::INT AS goals,
       (e ->> 'assists')::INT AS assists,
       (e ->> 'penalties')::INT AS penalties,
       (e ->> 'playedMatches')::INT AS played_matches,
       run_at AS loaded_at
FROM {{raw_entries}}
WHERE dataset = 'scorers'
