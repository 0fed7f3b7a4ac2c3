WITH newest AS (
    FROM dim_scorers
    WHERE competition_id IS NOT NULL AND season_id IS NOT NULL
    QUALIFY loaded_at = max(loaded_at) OVER (PARTITION BY competition_id, season_id)
)
SELECT p.competition_id, p.season_id, player_id, p.team_id, goals, goals_for AS team_goals,
       if(goals_for > 0, goals / goals_for, NULL) AS goal_share
FROM newest p
LEFT JOIN standings_snapshot s
    ON s.standing_type = 'TOTAL' AND s.competition_id = p.competition_id AND s.season_id = p.season_id
   AND s.team_id = p.team_id AND s.loaded_at::DATE <= p.loaded_at::DATE
QUALIFY row_number() OVER (
    PARTITION BY p.competition_id, p.season_id, player_id ORDER BY p.id DESC, s.loaded_at DESC, s.id DESC) = 1
