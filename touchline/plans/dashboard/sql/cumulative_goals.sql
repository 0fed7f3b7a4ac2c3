SELECT match_id, team_id, competition_id, season_id, (row_number() OVER w)::INT AS game_no, goals_for::INT AS goals_for,
       (sum(goals_for) OVER w)::BIGINT AS total_goals_for, (sum(goals_against) OVER w)::BIGINT AS total_goals_against,
       (sum(points) OVER w)::BIGINT AS total_points
FROM {{season_results}}
WINDOW w AS (PARTITION BY competition_id, season_id, team_id ORDER BY match_timestamp NULLS LAST, match_id)
