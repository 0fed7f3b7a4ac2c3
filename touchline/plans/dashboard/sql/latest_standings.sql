SELECT * FROM standings_snapshot
WHERE competition_id IS NOT NULL
QUALIFY loaded_at = max(loaded_at) OVER (PARTITION BY competition_id, standing_type)
