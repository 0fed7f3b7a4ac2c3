SELECT * FROM {{flatten_scorers}}
SEMI JOIN (FROM {{valid_responses}} WHERE dataset = 'scorers') USING (competition_code, loaded_at)
