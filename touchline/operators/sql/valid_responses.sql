SELECT dataset, competition_code, run_at AS loaded_at FROM {{entry_counts}} WHERE null_ids = 0
