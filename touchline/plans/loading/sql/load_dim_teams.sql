SELECT *, false AS is_new FROM dim_teams
UNION ALL
SELECT * EXCLUDE (competition_code, entry_no), true
FROM {{valid_teams}} ANTI JOIN dim_teams USING (team_id)
QUALIFY row_number() OVER (PARTITION BY team_id ORDER BY loaded_at, competition_code, entry_no) = 1
