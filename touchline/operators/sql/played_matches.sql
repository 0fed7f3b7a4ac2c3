SELECT *, home_score_fulltime::BIGINT AS home_goals, away_score_fulltime::BIGINT AS away_goals
FROM fact_matches
WHERE status = 'FINISHED' AND home_team_id <> away_team_id
  AND home_score_fulltime IS NOT NULL AND away_score_fulltime IS NOT NULL
