SELECT a.match_id, b.match_id AS original_id, competition_id,
       abs(epoch_us(a.match_timestamp) - epoch_us(b.match_timestamp)) // 1000000 AS seconds_apart
FROM fact_matches a JOIN fact_matches b USING (competition_id, season_id, home_team_id, away_team_id)
WHERE b.match_id < a.match_id
  AND b.match_timestamp BETWEEN a.match_timestamp - INTERVAL 72 HOURS AND a.match_timestamp + INTERVAL 72 HOURS
QUALIFY b.match_id = min(b.match_id) OVER (PARTITION BY a.match_id)
