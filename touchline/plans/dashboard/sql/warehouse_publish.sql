WITH unchanged(table_name, year, key, loaded_at, goals) AS (
    SELECT 'dim_teams', NULL::INT, team_id, loaded_at, 0 FROM dim_teams
    UNION ALL SELECT 'dim_dates', NULL, date_id, NULL, 0 FROM dim_dates
    UNION ALL SELECT 'standings_snapshot', NULL, id, loaded_at, 0 FROM standings_snapshot
    UNION ALL SELECT 'dim_scorers', NULL, id, loaded_at, 0 FROM dim_scorers
), published AS (
    SELECT unnest([1, 2]) AS publication, * FROM unchanged
    UNION ALL
    SELECT publication, 'fact_matches', year, match_id, loaded_at,
           coalesce(home_score_fulltime, 0)::BIGINT + coalesce(away_score_fulltime, 0)
    FROM (SELECT 1 AS publication, * FROM fact_matches UNION ALL SELECT 2, * EXCLUDE (action) FROM {{upsert_matches}})
)
SELECT publication, table_name, year, count(*) AS row_count, count(DISTINCT key) AS key_count,
       max(loaded_at) AS last_loaded_at, sum(goals)::BIGINT AS goals
FROM published
GROUP BY ALL
