"""Data sources and sinks: the feed, landing directories, and Parquet and JDBC warehouses."""
