-- The rows that a load adds to dim_scorers, without their ids.
SELECT * EXCLUDE (competition_code, entry_no)
FROM {{valid_scorers}} n
ANTI JOIN dim_scorers s ON s.competition_id = n.competition_id AND s.loaded_at::DATE = n.loaded_at::DATE
QUALIFY competition_id IS NULL
     OR rank() OVER (PARTITION BY competition_id, loaded_at::DATE ORDER BY loaded_at, competition_code) = 1
