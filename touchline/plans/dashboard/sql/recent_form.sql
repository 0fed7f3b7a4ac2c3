SELECT competition_id, season_id, team_id, count(*)::INT AS matches,
       string_agg(result, ',' ORDER BY match_timestamp DESC, match_id DESC) AS form, sum(points)::BIGINT AS points,
       sum(goals_for)::BIGINT AS goals_for, sum(goals_against)::BIGINT AS goals_against,
       max(match_timestamp) AS last_kickoff
FROM (
    FROM {{season_results}}
    WHERE match_timestamp IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY competition_id, season_id, team_id ORDER BY match_timestamp DESC, match_id DESC) <= 5
)
GROUP BY ALL
