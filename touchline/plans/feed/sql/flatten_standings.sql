SELECT competition_code, table_no::INT AS table_no, entry_no::INT AS entry_no,
       coalesce(competition -> 'id', '0')::BIGINT AS competition_id,
       if((competition -> 'name') IS NULL, '', competition ->> 'name') AS competition_name,
       coalesce(season -> 'id', '0')::BIGINT AS season_id,
       if((season -> 'startDate') IS NULL, '', season ->> 'startDate') AS season_start,
       if((season -> 'endDate') IS NULL, '', season ->> 'endDate') AS season_end,
       if(type IS NULL, 'TOTAL', type ->> '$') AS standing_type,
       coalesce(e -> 'position', '0')::INT AS position,
       coalesce(e -> '$.team.id', '0')::BIGINT AS team_id,
       if((e -> '$.team.name') IS NULL, '', e ->> '$.team.name') AS team_name,
       coalesce(e -> 'playedGames', '0')::INT AS played_games,
       coalesce(e -> 'won', '0')::INT AS won,
       coalesce(e -> 'draw', '0')::INT AS draw,
       coalesce(e -> 'lost', '0')::INT AS lost,
       coalesce(e -> 'goalsFor', '0')::INT AS goals_for,
       coalesce(e -> 'goalsAgainst', '0')::INT AS goals_against,
       coalesce(e -> 'goalDifference', '0')::INT AS goal_difference,
       coalesce(e -> 'points', '0')::INT AS points,
       coalesce(e ->> 'form', '') AS form,
       run_at AS loaded_at
FROM {{raw_entries}}
WHERE dataset = 'standings'
