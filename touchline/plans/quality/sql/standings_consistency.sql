SELECT * FROM (
    SELECT id, unnest(['played_games', 'goal_difference', 'points']) AS rule, competition_id, team_id,
           unnest([played_games, goal_difference, points])::BIGINT AS stated,
           unnest([won::BIGINT + draw + lost, goals_for::BIGINT - goals_against, 3 * won::BIGINT + draw]) AS expected
    FROM standings_snapshot
)
WHERE (stated = expected) IS NOT TRUE
