SELECT competition_code, run_at, count(*)::INT AS received,
       concat_ws(',', if(bool_or(dataset = 'teams'), NULL, 'teams'),
                      if(bool_or(dataset = 'matches'), NULL, 'matches'),
                      if(bool_or(dataset = 'standings'), NULL, 'standings'),
                      if(bool_or(dataset = 'scorers'), NULL, 'scorers')) AS missing,
       CASE WHEN received < 4 THEN 'incomplete'
            WHEN count(*) FILTER (null_ids = 0) = 4 THEN 'ready'
            ELSE 'rejected' END AS state
FROM {{parsed_responses}} LEFT JOIN {{entry_counts}} USING (dataset, competition_code, run_at)
GROUP BY competition_code, run_at
