SELECT 'dim_teams' AS table_name, team_id AS key_id, NULL::DATE AS snapshot_date FROM {{load_dim_teams}} WHERE is_new
UNION SELECT 'fact_matches', match_id, NULL FROM {{load_fact_matches}} WHERE is_new
UNION SELECT 'dim_dates', date_id, NULL FROM {{load_dim_dates}} WHERE is_new
UNION SELECT 'standings_snapshot', competition_id, loaded_at::DATE FROM {{appended_standings}}
UNION SELECT 'dim_scorers', competition_id, loaded_at::DATE FROM {{appended_scorers}}
