WITH tables AS (
    FROM {{latest_standings}}
    WHERE standing_type = 'TOTAL'
    QUALIFY id = max(id) OVER (PARTITION BY competition_id, team_id)
), best AS (
    SELECT competition_id, team_id, player_id AS top_scorer_id, goals AS top_scorer_goals
    FROM (FROM dim_scorers QUALIFY loaded_at = max(loaded_at) OVER (PARTITION BY competition_id))
    WHERE goals IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY competition_id, team_id ORDER BY goals DESC, player_id) = 1
)
SELECT competition_id, team_id, season_id, short_name, position, points, form, coalesce(home_points, 0) AS home_points,
       coalesce(away_points, 0) AS away_points, top_scorer_id, top_scorer_goals
FROM tables
LEFT JOIN {{home_away_performance}} USING (competition_id, season_id, team_id)
LEFT JOIN best USING (competition_id, team_id)
LEFT JOIN dim_teams USING (team_id)
