SELECT referee, count(*) AS matches, count(DISTINCT competition_id) AS competitions,
       count(*) FILTER (home_goals > away_goals) AS home_wins, count(*) FILTER (home_goals = away_goals) AS draws,
       count(*) FILTER (home_goals < away_goals) AS away_wins, avg(home_goals + away_goals) AS goals_per_match
FROM (SELECT DISTINCT *, trim(unnest(string_split(referees, ',')), ' ') AS referee FROM {{played_matches}})
WHERE referee <> ''
GROUP BY ALL
