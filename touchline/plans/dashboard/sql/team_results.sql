SELECT match_id, venue, team_id, opponent_id, competition_id, season_id, match_timestamp,
       goals_for::INT AS goals_for, goals_against::INT AS goals_against, result, points
FROM {{results_by_team}}
