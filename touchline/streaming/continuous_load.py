"""Streaming load of the star schema. Each valid response is loaded independently, as soon as it arrives."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.streaming import StreamingQuery

from touchline.feeds import MATCHES, Feed
from touchline.functions.dates import to_utc_date
from touchline.operators.incremental import (
    append_dates,
    append_candidates,
    build_valid_candidates,
)
from touchline.operators.keyed import union_with_label
from touchline.sources.responses import stream_feeds
from touchline.sources.scratch import ScratchSpace
from touchline.sources.warehouse import ParquetWarehouse, Warehouse, create_working_copy
from touchline.streaming.runner import StreamTarget, await_all
from touchline.tables import SNAPSHOT_TABLES, STAR_SCHEMA, Table


def load_batch(feed: Feed, responses: DataFrame, warehouse: Warehouse) -> None:
    """Load a micro-batch into the feed's table. Match candidates are computed once and reused for the date dimension."""
    with ScratchSpace(warehouse.spark) as scratch:
        candidates_df = scratch.save(
            build_valid_candidates(responses, feed, with_dates=True)
        )
        append_candidates(warehouse, feed, responses, candidates_df, small_batch=True)
        if feed is MATCHES:
            append_dates(warehouse, candidates_df)


def start_loading(
    responses: Mapping[Feed, DataFrame], target: StreamTarget
) -> list[StreamingQuery]:
    """Start one stream per dataset, so each table has a single writer and a slow dataset does not block the others."""
    return [
        target.start(f"load_{feed.name}", stream_df, partial(load_batch, feed))
        for feed, stream_df in responses.items()
    ]


def find_added_keys(before: Warehouse, after: Warehouse) -> DataFrame:
    """Return the keys in `after` but not in `before`. Snapshot tables report the competitions and dates of new rows."""

    def diff_table(table: Table) -> DataFrame:
        # Force a sort-merge join. Spark estimates the key columns from their share of the file size, so it would
        # otherwise broadcast millions of keys.
        added_df = after.read(table).join(
            before.read(table).hint("merge"), list(table.key), "left_anti"
        )
        if table in SNAPSHOT_TABLES:
            return added_df.select(
                "competition_id", to_utc_date("loaded_at")
            ).distinct()
        return added_df.select(*table.key, lit(None).cast("date"))

    keys_by_table = {
        table.name: diff_table(table).toDF("key_id", "snapshot_date")
        for table in STAR_SCHEMA
    }
    return union_with_label("table_name", keys_by_table)


def stream_warehouse_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all ingested responses into a copy of the warehouse and return the added keys.

    The result has one row per new team, match and date, and one per new competition and date in the snapshot tables.
    It does not depend on arrival order, although the values stored for a key do.
    """
    warehouse = create_working_copy(spark, data_dir, *STAR_SCHEMA)
    await_all(start_loading(stream_feeds(spark, data_dir), StreamTarget(warehouse)))
    return find_added_keys(ParquetWarehouse(spark, data_dir), warehouse)
