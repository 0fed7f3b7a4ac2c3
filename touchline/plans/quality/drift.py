"""Detect drift between the insert-only tables and the latest feed data."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, arrays_zip, col, inline, isnull, lit

from touchline.feeds import MATCHES, TEAMS, Feed
from touchline.operators.flatten import get_latest_entries, explode_selected_entries
from touchline.operators.incremental import build_valid_candidates
from touchline.operators.keyed import union_with_label
from touchline.session import run_concurrently
from touchline.sources.scratch import ScratchSpace, materialize
from touchline.sources.warehouse import read_table


def detect_drift(stored: DataFrame, responses: DataFrame, feed: Feed) -> DataFrame:
    """Report feed ids absent from the table ('missing') and stored values changed by a newer entry ('differs').

    Entries newer than their stored rows are selected by id first, so only their responses are fully parsed. Joins
    with the table use sort-merge instead of broadcast: ids and entries are much larger than their file sizes suggest.
    """
    (key,) = feed.table.key
    compare_cols = [
        field.column for field in (*feed.envelope, *feed.entry) if field.column != key
    ]

    def to_string_array(alias: str) -> Column:
        return array(*(col(column).cast("string") for column in compare_cols)).alias(
            alias
        )

    def format_findings(df: DataFrame, finding: str) -> DataFrame:
        finding_col = lit(finding).alias("finding")
        return df.select(
            col(key).alias("key_id"),
            "column_name",
            finding_col,
            "stored_value",
            "feed_value",
            "run_at",
        )

    with ScratchSpace(stored.sparkSession) as scratch:
        latest = get_latest_entries(build_valid_candidates(responses, feed), key)
        load_times = stored.select(key, col("loaded_at").alias("stored_at")).hint(
            "merge"
        )
        candidates = scratch.save(latest.join(load_times, key, "left"))
        null_cols = dict.fromkeys(
            ("column_name", "stored_value", "feed_value"), lit(None).cast("string")
        )
        missing = candidates.where(isnull("stored_at")).withColumns(null_cols)

        entries = explode_selected_entries(
            responses, feed, candidates.where(col("stored_at") < col("run_at")), scratch
        )
        stored_values = stored.select(key, to_string_array("stored_value")).hint(
            "merge"
        )
        joined = entries.select(key, "run_at", to_string_array("feed_value")).join(
            stored_values, key
        )
        unpivot_expr = inline(
            arrays_zip(
                lit(compare_cols).alias("column_name"), "stored_value", "feed_value"
            )
        )
        changed = joined.select(key, "run_at", unpivot_expr).where(
            ~col("stored_value").eqNullSafe(col("feed_value"))
        )
        return materialize(
            format_findings(missing, "missing").unionByName(
                format_findings(changed, "differs")
            )
        )


def warehouse_drift_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report teams and matches missing from the warehouse, and values the provider has changed since they were loaded.

    Compares against the latest valid entry for each id. Returns one row per missing id and one per mismatched column,
    with both values as strings. Columns derived from the kick-off string are not compared. The audit is read-only.
    """

    def audit_feed(feed: Feed) -> DataFrame:
        return detect_drift(
            read_table(spark, data_dir, feed.table),
            read_table(spark, data_dir, feed.raw),
            feed,
        )

    audits = run_concurrently(spark, audit_feed, (TEAMS, MATCHES))
    return union_with_label(
        "table_name", {feed.table.name: df for feed, df in audits.items()}
    )
