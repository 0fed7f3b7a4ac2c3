SELECT * FROM {{flatten_matches}}
SEMI JOIN (FROM {{valid_responses}} WHERE dataset = 'matches') USING (competition_code, loaded_at)
