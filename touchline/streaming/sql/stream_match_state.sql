SELECT match_id, competition_id, season_id, utc_date, status, home_score_fulltime, away_score_fulltime, winner,
       loaded_at AS updated_at, min(loaded_at) OVER w AS first_seen,
       min(loaded_at) FILTER (status = 'FINISHED') OVER w AS first_finished
FROM {{valid_matches}}
WINDOW w AS (PARTITION BY match_id)
QUALIFY row_number() OVER (w ORDER BY loaded_at DESC, competition_code DESC, entry_no) = 1
