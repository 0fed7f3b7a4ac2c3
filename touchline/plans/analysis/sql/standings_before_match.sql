WITH lines AS (
    SELECT * FROM standings_snapshot
    WHERE standing_type = 'TOTAL'
    QUALIFY id = max(id) OVER (PARTITION BY competition_id, season_id, team_id, loaded_at)
)
SELECT m.match_id, h.position AS home_position, h.points AS home_points, h.loaded_at AS home_as_of,
       a.position AS away_position, a.points AS away_points, a.loaded_at AS away_as_of
FROM fact_matches m
ASOF LEFT JOIN lines h ON h.competition_id = m.competition_id AND h.season_id = m.season_id
                      AND h.team_id = m.home_team_id AND m.match_timestamp > h.loaded_at
ASOF LEFT JOIN lines a ON a.competition_id = m.competition_id AND a.season_id = m.season_id
                      AND a.team_id = m.away_team_id AND m.match_timestamp > a.loaded_at
