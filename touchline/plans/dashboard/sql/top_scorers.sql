WITH newest AS (
    FROM dim_scorers WHERE competition_id IS NOT NULL QUALIFY loaded_at = max(loaded_at) OVER (PARTITION BY competition_id)
), players AS (
    FROM newest QUALIFY id = max(id) OVER (PARTITION BY competition_id, player_id)
)
SELECT competition_id, (row_number() OVER w)::INT AS place, season_id, player_id, player_name, team_id, team_name,
       goals, assists, penalties, played_matches, if(played_matches > 0, goals / played_matches, NULL) AS goals_per_match
FROM players
WINDOW w AS (PARTITION BY competition_id ORDER BY coalesce(goals, 0) DESC, coalesce(assists, 0) DESC, player_id)
QUALIFY place <= 10
