WITH entries AS (
    SELECT 'teams' AS dataset, * FROM {{flatten_teams}}
    UNION ALL BY NAME SELECT 'matches' AS dataset, * FROM {{flatten_matches}}
    UNION ALL BY NAME SELECT 'standings' AS dataset, * FROM {{flatten_standings}}
    UNION ALL BY NAME SELECT 'scorers' AS dataset, * FROM {{flatten_scorers}}
), limits(max_allowed, names) AS (
    VALUES (10, ['tla']),
           (20, ['status', 'winner', 'duration', 'season_start', 'season_end', 'standing_type', 'form']),
           (50, ['short_name', 'country', 'club_colors', 'stage', 'utc_date', 'nationality']),
           (100, ['team_name', 'stadium', 'competition_name', 'home_team_name', 'away_team_name', 'player_name']),
           (200, ['website', 'referees'])
), lengths AS (
    SELECT dataset, competition_code, loaded_at, column_name, max_allowed, length(entry ->> column_name) AS length
    FROM (SELECT dataset, competition_code, loaded_at, to_json(entries) AS entry FROM entries),
         (SELECT max_allowed, unnest(names) AS column_name FROM limits)
), keys AS (
    SELECT dataset, competition_code, loaded_at, if(dataset = 'teams', 'team_id', 'match_id') AS column_name,
           count(*) - count(id) AS nulls, count(id) - count(DISTINCT id) AS repeats
    FROM (SELECT *, coalesce(team_id, match_id) AS id FROM entries WHERE dataset IN ('teams', 'matches'))
    GROUP BY ALL
)
SELECT dataset, competition_code, loaded_at AS run_at, column_name, 'too_long' AS rule, count(*) AS violations,
       max(length)::INT AS max_length
FROM lengths
WHERE length > max_allowed
GROUP BY ALL
UNION ALL
SELECT dataset, competition_code, loaded_at, column_name, 'null_key', keys.nulls, NULL FROM keys WHERE keys.nulls > 0
UNION ALL
SELECT dataset, competition_code, loaded_at, column_name, 'repeated_key', repeats, NULL FROM keys WHERE repeats > 0
