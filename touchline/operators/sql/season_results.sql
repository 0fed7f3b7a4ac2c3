SELECT * FROM {{results_by_team}} WHERE competition_id IS NOT NULL AND season_id IS NOT NULL
