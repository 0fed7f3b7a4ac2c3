WITH counted AS (
    SELECT competition_id, season_id, count(*) AS matches,
           count(*) FILTER (match_id IN (SELECT match_id FROM {{played_matches}})) AS played,
           min(match_date) AS first_match_date, max(match_date) AS last_match_date,
           first(competition_name ORDER BY loaded_at DESC, competition_name DESC NULLS LAST) AS match_name
    FROM fact_matches
    GROUP BY ALL
), stated AS (
    SELECT * FROM standings_snapshot
    QUALIFY row_number() OVER (
        PARTITION BY competition_id, season_id
        ORDER BY loaded_at DESC, competition_name DESC NULLS LAST, season_start DESC NULLS LAST,
                 season_end DESC NULLS LAST) = 1
)
SELECT competition_id, season_id, coalesce(nullif(competition_name, ''), nullif(match_name, '')) AS competition_name,
       season_start, season_end, coalesce(matches, 0) AS matches, coalesce(played, 0) AS played,
       first_match_date, last_match_date, loaded_at AS last_table_at
FROM counted FULL JOIN stated USING (competition_id, season_id)
WHERE competition_id <> 0 AND season_id <> 0
