WITH merged AS (FROM {{upsert_matches}}),
     earlier AS (FROM {{derive_standings}}),
     recounted AS (WITH fact_matches AS (FROM merged) FROM {{derive_standings}})
SELECT competition_id, season_id, team_id, coalesce(r.played, 0) AS played, coalesce(r.goals_for, 0) AS goals_for,
       coalesce(r.goals_against, 0) AS goals_against, coalesce(r.points, 0) AS points,
       coalesce(e.played, 0) AS played_before, coalesce(e.points, 0) AS points_before
FROM recounted r FULL JOIN earlier e USING (competition_id, season_id, team_id)
