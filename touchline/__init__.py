"""Match and league statistics on Spark: from landed JSON responses to a star schema and its dashboards."""
