WITH compared AS (
    SELECT *, competition_id IS NOT NULL AND season_id IS NOT NULL AS in_a_season,
           lag(loaded_at) OVER player AS earlier_at,
           goals < lag(goals IGNORE NULLS) OVER player
           OR assists < lag(assists IGNORE NULLS) OVER player
           OR penalties < lag(penalties IGNORE NULLS) OVER player
           OR played_matches < lag(played_matches IGNORE NULLS) OVER player AS fell
    FROM dim_scorers
    WINDOW player AS (PARTITION BY competition_id, season_id, player_id ORDER BY loaded_at, id)
)
SELECT id, rule, competition_id, season_id, player_id
FROM compared, LATERAL (VALUES
    ('missing_goals', goals IS NULL),
    ('negative_total', goals < 0 OR assists < 0 OR penalties < 0 OR played_matches < 0),
    ('penalties_above_goals', penalties > goals),
    ('goals_without_matches', goals > 0 AND played_matches = 0),
    ('listed_twice', in_a_season AND loaded_at = earlier_at),
    ('total_fell', in_a_season AND loaded_at > earlier_at AND fell)
) AS rules(rule, broken)
WHERE broken
