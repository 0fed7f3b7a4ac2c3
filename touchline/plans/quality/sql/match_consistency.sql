WITH finished AS (FROM fact_matches WHERE status = 'FINISHED')
SELECT match_id, 'unknown_status' AS rule, competition_id FROM fact_matches
WHERE coalesce(status, '') NOT IN
    ('SCHEDULED', 'TIMED', 'IN_PLAY', 'PAUSED', 'FINISHED', 'POSTPONED', 'SUSPENDED', 'CANCELLED', 'AWARDED')
UNION ALL
SELECT match_id, 'same_team', competition_id FROM fact_matches WHERE home_team_id = away_team_id
UNION ALL
SELECT match_id, 'halftime_above_fulltime', competition_id FROM fact_matches
WHERE home_score_halftime > home_score_fulltime OR away_score_halftime > away_score_fulltime
UNION ALL
SELECT match_id, 'missing_team', competition_id FROM finished WHERE home_team_id IS NULL OR away_team_id IS NULL
UNION ALL
SELECT match_id, 'missing_score', competition_id FROM finished
WHERE home_score_fulltime IS NULL OR away_score_fulltime IS NULL
UNION ALL
SELECT match_id, 'wrong_winner', competition_id FROM finished
WHERE duration IS DISTINCT FROM 'PENALTY_SHOOTOUT'
  AND coalesce(winner, '')
      <> ['AWAY_TEAM', 'DRAW', 'HOME_TEAM'][sign(home_score_fulltime::BIGINT - away_score_fulltime) + 2]
