WITH lines AS (
    SELECT *, count(*) OVER (PARTITION BY competition_id, season_id, points) AS level_teams FROM {{derive_standings}}
), compared AS (
    SELECT t.competition_id, t.season_id, t.team_id, t.points, t.goal_difference, t.goals_for, t.level_teams,
           sum(if(o.points = t.points, r.points, 0))::BIGINT AS mutual_points,
           sum(if(o.points = t.points, r.goals_for - r.goals_against, 0))::BIGINT AS mutual_goal_difference
    FROM lines t
    JOIN {{season_results}} r USING (competition_id, season_id, team_id)
    JOIN lines o ON o.competition_id = t.competition_id AND o.season_id = t.season_id AND o.team_id = r.opponent_id
    GROUP BY ALL
)
SELECT competition_id, season_id, team_id,
       (row_number() OVER (PARTITION BY competition_id, season_id
                           ORDER BY points DESC, mutual_points DESC, mutual_goal_difference DESC,
                                    goal_difference DESC, goals_for DESC, team_id))::INT AS position,
       points, goal_difference, goals_for, level_teams, mutual_points, mutual_goal_difference
FROM compared
