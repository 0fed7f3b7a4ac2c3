SELECT competition_id, season_id, count(*) AS matches, count(*) FILTER (stale) AS stale_matches,
       min(match_timestamp) FILTER (stale) AS oldest_kickoff, max(match_timestamp) FILTER (stale) AS newest_kickoff
FROM (
    SELECT *, status IN ('SCHEDULED', 'TIMED', 'IN_PLAY', 'PAUSED')
              AND match_timestamp + INTERVAL 24 HOURS < max(loaded_at) OVER () AS stale
    FROM fact_matches
)
GROUP BY ALL
HAVING stale_matches > 0
