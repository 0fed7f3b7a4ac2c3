-- The ordinary league tables, with the feed's newest entries in the place of the stored matches.
WITH fact_matches AS (FROM {{newest_matches}})
SELECT competition_id, season_id, team_id, position, played, goals_for, goals_against, points
FROM {{derive_standings}}
