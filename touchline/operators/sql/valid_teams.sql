SELECT * FROM {{flatten_teams}}
SEMI JOIN (FROM {{valid_responses}} WHERE dataset = 'teams') USING (competition_code, loaded_at)
