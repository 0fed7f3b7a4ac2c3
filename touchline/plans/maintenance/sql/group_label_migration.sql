WITH labels AS (
    SELECT dataset, competition_code, run_at AS loaded_at, item_no,
           if(json_type(item, '$.group') = 'VARCHAR', item ->> 'group', NULL) AS group_label
    FROM (
        SELECT dataset, competition_code, run_at, unnest(list) AS item, generate_subscripts(list, 1) AS item_no
        FROM (SELECT *, json_extract(doc -> dataset, '$[*]') AS list FROM {{parsed_responses}})
    )
), matches AS (
    FROM (SELECT *, 'matches' AS dataset, entry_no AS item_no FROM {{valid_matches}})
    JOIN labels USING (dataset, competition_code, loaded_at, item_no)
), standings AS (
    FROM (SELECT *, 'standings' AS dataset, table_no AS item_no FROM {{valid_standings}})
    JOIN labels USING (dataset, competition_code, loaded_at, item_no)
), stored AS (
    SELECT 'fact_matches' AS table_name, competition_id, season_id, loaded_at,
           (SELECT first(e.group_label ORDER BY e.loaded_at DESC, e.group_label)
            FROM matches e WHERE e.match_id = m.match_id AND e.group_label IS NOT NULL) AS group_label
    FROM fact_matches m
    UNION ALL
    SELECT 'standings_snapshot', competition_id, season_id, loaded_at,
           (SELECT first(e.group_label ORDER BY e.loaded_at DESC, e.group_label)
            FROM standings e
            WHERE e.competition_id = s.competition_id AND e.season_id = s.season_id AND e.team_id = s.team_id
              AND 0 NOT IN (e.competition_id, e.season_id, e.team_id) AND e.group_label IS NOT NULL)
    FROM standings_snapshot s
), appended AS (
    SELECT 'standings_snapshot', competition_id, season_id, loaded_at, group_label
    FROM standings e
    WHERE NOT EXISTS (
        FROM stored s
        WHERE s.table_name = 'standings_snapshot' AND s.competition_id = e.competition_id
          AND s.group_label IS NOT DISTINCT FROM e.group_label AND s.loaded_at::DATE = e.loaded_at::DATE)
    QUALIFY competition_id IS NULL OR 1 = rank() OVER (
        PARTITION BY competition_id, group_label, loaded_at::DATE ORDER BY loaded_at, competition_code)
)
SELECT table_name, competition_id, season_id, group_label, count(*) AS row_count, count(*) FILTER (is_new) AS added,
       count(DISTINCT loaded_at::DATE) AS load_days
FROM (SELECT *, false AS is_new FROM stored UNION ALL SELECT *, true FROM appended)
GROUP BY ALL
