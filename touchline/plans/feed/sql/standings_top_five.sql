SELECT competition_code, entry_no::INT AS entry_no, run_at, competition ->> 'name' AS competition_name,
       season ->> 'startDate' AS season_start, season ->> 'endDate' AS season_end,
       (e ->> 'position')::INT AS position, e ->> '$.team.name' AS team_name, (e ->> 'points')::INT AS points
FROM {{raw_entries}}
WHERE dataset = 'standings' AND table_no = 1 AND entry_no <= 5
QUALIFY run_at = max(run_at) OVER (PARTITION BY competition_code)
