WITH newest AS (
    FROM {{valid_scorers}} QUALIFY loaded_at = max(loaded_at) OVER (PARTITION BY competition_code)
), players AS (
    FROM newest QUALIFY entry_no = min(entry_no) OVER (PARTITION BY competition_code, player_id)
)
SELECT competition_code, player_id, (row_number() OVER w)::INT AS place, player_name, team_id, goals, assists, penalties,
       loaded_at AS run_at
FROM players
WINDOW w AS (PARTITION BY competition_code ORDER BY coalesce(goals, 0) DESC, coalesce(assists, 0) DESC, player_id)
