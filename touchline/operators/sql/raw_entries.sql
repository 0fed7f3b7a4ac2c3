-- Each entry as JSON (e), beside the parts of its body that apply to it.
WITH items AS NOT MATERIALIZED (
    SELECT dataset, competition_code, run_at, doc -> 'competition' AS competition, doc -> 'season' AS season,
           unnest(list) AS item, generate_subscripts(list, 1) AS item_no
    FROM (SELECT *, json_extract(doc -> dataset, '$[*]') AS list FROM {{parsed_responses}})
)
SELECT * EXCLUDE (item, item_no), NULL::JSON AS type, 1 AS table_no, item_no AS entry_no, item AS e
FROM items
WHERE dataset <> 'standings'
UNION ALL
SELECT * EXCLUDE (item, item_no, list), item -> 'type', item_no, generate_subscripts(list, 1), unnest(list)
FROM (SELECT *, json_extract(item, '$.table[*]') AS list FROM items WHERE dataset = 'standings')
