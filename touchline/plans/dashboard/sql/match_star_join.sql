SELECT match_id, competition_id, status, home_score_fulltime, away_score_fulltime,
       h.team_name AS home_name, h.country AS home_country, h.stadium AS home_stadium,
       a.team_name AS away_name, a.country AS away_country, d.date_id, d.year, d.month, d.day_of_week
FROM fact_matches
LEFT JOIN dim_teams h ON h.team_id = home_team_id
LEFT JOIN dim_teams a ON a.team_id = away_team_id
LEFT JOIN dim_dates d ON d.full_date = match_date
