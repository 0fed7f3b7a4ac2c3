SELECT * FROM {{flatten_standings}}
SEMI JOIN (FROM {{valid_responses}} WHERE dataset = 'standings') USING (competition_code, loaded_at)
