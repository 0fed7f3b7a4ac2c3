WITH leagues AS (
    SELECT competition_code, arg_max(id, run_at) AS competition_id
    FROM (SELECT *, (doc ->> '$.competition.id')::BIGINT AS id FROM {{parsed_responses}} WHERE dataset = 'standings')
    WHERE competition_code IN ('PL', 'PD', 'BL1') AND id IS NOT NULL
    GROUP BY ALL
)
SELECT competition_code, match_id, competition_id, season_id, matchday, match_timestamp, status, home_team_name,
       away_team_name, home_score_fulltime, away_score_fulltime
FROM fact_matches JOIN leagues USING (competition_id)
