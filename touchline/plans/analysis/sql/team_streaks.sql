SELECT team_id, length(history) AS matches,
       list_max([length(run) FOR run IN regexp_split_to_array(history, '[DL]')]) AS longest_wins,
       list_max([length(run) FOR run IN regexp_split_to_array(history, 'L')]) AS longest_unbeaten,
       list_max([length(run) FOR run IN regexp_split_to_array(history, '[WD]')]) AS longest_losses,
       right(history, 1) AS current_result,
       length(history) - length(rtrim(history, current_result)) AS current_length
FROM (
    SELECT team_id, string_agg(result, '' ORDER BY match_timestamp, match_id) AS history
    FROM {{results_by_team}}
    WHERE match_timestamp IS NOT NULL
    GROUP BY ALL
)
