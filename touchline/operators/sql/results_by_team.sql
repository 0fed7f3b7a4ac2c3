SELECT *,
       CASE WHEN goals_for > goals_against THEN 'W' WHEN goals_for = goals_against THEN 'D' ELSE 'L' END AS result,
       CASE result WHEN 'W' THEN 3 WHEN 'D' THEN 1 ELSE 0 END AS points
FROM (
    SELECT *, 'HOME' AS venue, home_team_id AS team_id, away_team_id AS opponent_id,
           home_goals AS goals_for, away_goals AS goals_against
    FROM {{played_matches}}
    UNION ALL
    SELECT *, 'AWAY', away_team_id, home_team_id, away_goals, home_goals FROM {{played_matches}}
)
