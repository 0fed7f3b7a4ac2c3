WITH results AS (
    FROM {{season_results}} WHERE matchday IS NOT NULL
), lines AS (
    SELECT competition_id, season_id, d.matchday, team_id, count(*) FILTER (r.matchday <= d.matchday) AS played,
           sum(if(r.matchday <= d.matchday, points, 0))::BIGINT AS points,
           sum(if(r.matchday <= d.matchday, goals_for - goals_against, 0))::BIGINT AS goal_difference,
           sum(if(r.matchday <= d.matchday, goals_for, 0))::BIGINT AS goals_for
    FROM (SELECT DISTINCT competition_id, season_id, matchday FROM results) d
    JOIN results r USING (competition_id, season_id)
    GROUP BY ALL
)
SELECT competition_id, season_id, matchday, team_id,
       (row_number() OVER (PARTITION BY competition_id, season_id, matchday
                           ORDER BY points DESC, goal_difference DESC, goals_for DESC, team_id))::INT AS position,
       played, points, goal_difference, goals_for
FROM lines
