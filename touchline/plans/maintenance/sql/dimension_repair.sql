WITH mentions(team_id, team_name, loaded_at) AS (
    SELECT home_team_id, home_team_name, loaded_at FROM fact_matches
    UNION ALL SELECT away_team_id, away_team_name, loaded_at FROM fact_matches
    UNION ALL SELECT team_id, team_name, loaded_at FROM standings_snapshot
    UNION ALL SELECT team_id, team_name, loaded_at FROM dim_scorers
), described AS (
    FROM (
        SELECT *, 'stored' AS origin FROM dim_teams
        UNION ALL BY NAME
        SELECT *, 'feed' AS origin FROM {{valid_teams}}
        QUALIFY row_number() OVER (PARTITION BY team_id ORDER BY loaded_at, competition_code, entry_no) = 1
    )
    WHERE coalesce(short_name, tla, country, founded::VARCHAR, stadium, club_colors, website) IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY team_id ORDER BY origin = 'feed') = 1
)
SELECT 'dim_teams' AS table_name, team_id AS key_id, team_name AS label, origin
FROM described SEMI JOIN mentions USING (team_id)
WHERE team_id <> 0 AND origin = 'feed'
UNION ALL
SELECT 'dim_teams', team_id, first(team_name ORDER BY loaded_at, team_name) FILTER (team_name <> ''), 'facts'
FROM mentions ANTI JOIN dim_teams USING (team_id) ANTI JOIN described USING (team_id)
WHERE team_id <> 0
GROUP BY team_id
UNION ALL
SELECT DISTINCT 'dim_dates', strftime(match_date, '%Y%m%d')::BIGINT AS key_id, match_date::VARCHAR, 'facts'
FROM fact_matches
WHERE match_date IS NOT NULL AND key_id NOT IN (SELECT date_id FROM dim_dates)
