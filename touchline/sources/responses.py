"""Batch and streaming access to the raw response tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from touchline.feeds import FEEDS, Feed
from touchline.sources.warehouse import read_table
from touchline.tables import Table


def append_raw_responses(responses: DataFrame, data_dir: str, raw_table: Table) -> None:
    """Append responses to a raw table. Readers tolerate duplicate rows, so a failed write is safe to retry."""
    responses.select(*raw_table.columns).write.parquet(
        f"{data_dir}/{raw_table.name}.parquet", mode="append"
    )


def read_feeds(spark: SparkSession, data_dir: str) -> dict[Feed, DataFrame]:
    """Read the raw responses of all four datasets."""
    return {feed: read_table(spark, data_dir, feed.raw) for feed in FEEDS}


def stream_feed(
    spark: SparkSession, data_dir: str, feed: Feed, files_per_batch: int = 1000
) -> DataFrame:
    """Stream a dataset's responses as files arrive in `<data_dir>/raw_<dataset>.parquet`."""
    reader = spark.readStream.schema(feed.raw.schema).option(
        "maxFilesPerTrigger", files_per_batch
    )
    # The streaming file source rejects a single-file path, so use a glob that matches a file or a directory.
    return reader.parquet(f"{data_dir}/{{{feed.raw.name}.parquet}}")


def stream_feeds(
    spark: SparkSession, data_dir: str, files_per_batch: int = 1000
) -> dict[Feed, DataFrame]:
    return {feed: stream_feed(spark, data_dir, feed, files_per_batch) for feed in FEEDS}
