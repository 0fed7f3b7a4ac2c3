SELECT link, missing_key, count(*) AS row_count, min(loaded_at) AS first_loaded_at
FROM (
    SELECT * FROM (
        SELECT 'fact_matches.home_team_id' AS link, home_team_id AS missing_key, loaded_at FROM fact_matches
        UNION ALL SELECT 'fact_matches.away_team_id', away_team_id, loaded_at FROM fact_matches
        UNION ALL SELECT 'standings_snapshot.team_id', team_id, loaded_at FROM standings_snapshot
        UNION ALL SELECT 'dim_scorers.team_id', team_id, loaded_at FROM dim_scorers
    ) ANTI JOIN dim_teams ON missing_key = team_id
    UNION ALL
    SELECT 'fact_matches.match_date', strftime(match_date, '%Y%m%d')::BIGINT, loaded_at
    FROM fact_matches ANTI JOIN dim_dates ON match_date = full_date
)
WHERE missing_key IS NOT NULL
GROUP BY ALL
