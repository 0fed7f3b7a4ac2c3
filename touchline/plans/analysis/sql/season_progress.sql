-- Each team's played matches and points of a season, and its matches that are not decided yet.
SELECT competition_id, season_id, team_id, count(points) AS played, count(*) - count(points) AS remaining,
       coalesce(sum(points), 0)::BIGINT AS points
FROM (
    SELECT competition_id, season_id, team_id, points FROM {{results_by_team}}
    UNION ALL
    SELECT competition_id, season_id, unnest([home_team_id, away_team_id]), NULL
    FROM fact_matches
    WHERE home_team_id <> away_team_id
      AND status IN ('SCHEDULED', 'TIMED', 'POSTPONED', 'IN_PLAY', 'PAUSED', 'SUSPENDED')
)
WHERE competition_id IS NOT NULL AND season_id IS NOT NULL
GROUP BY ALL
