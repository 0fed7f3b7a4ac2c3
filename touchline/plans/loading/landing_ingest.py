"""Validate and summarize the documents in a landing directory, quarantining invalid ones."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from touchline.feeds import FEEDS, PULL_KEY
from touchline.operators.incremental import append_new_rows
from touchline.operators.keyed import union_with_label
from touchline.operators.validation import OK, validate_responses
from touchline.session import run_concurrently
from touchline.sources.landing import read_landing, write_landing
from touchline.sources.responses import read_feeds
from touchline.sources.scratch import materialize, new_scratch_dir
from touchline.sources.warehouse import ParquetWarehouse
from touchline.tables import TEXT, TIMESTAMP, Table

QUARANTINED_DOCUMENTS = Table(
    "quarantine",
    key=("dataset", *PULL_KEY),
    columns={
        "dataset": TEXT,
        "competition_code": TEXT,
        "run_at": TIMESTAMP,
        "reason": TEXT,
        "body": TEXT,
    },
)


def ingest_landing(
    spark: SparkSession,
    landing_dir: str,
    competitions: Sequence[str] | None = None,
    season: int | None = None,
) -> DataFrame:
    """Count valid documents per dataset and competition code, and copy invalid ones to `<landing_dir>/quarantine`.

    A document is valid if it is a single JSON object with a non-empty array under its dataset's name.
    """
    is_valid = col("reason") == OK
    documents_by_dataset = {
        feed.name: validate_responses(
            read_landing(spark, landing_dir, feed, competitions, season), feed.only()
        )
        .withColumnRenamed("extract_verdict", "reason")
        .select(
            *PULL_KEY, "reason", "records", when(~is_valid, col("body")).alias("body")
        )
        for feed in FEEDS
    }
    validated = materialize(
        union_with_label("dataset", documents_by_dataset).distinct()
    )
    append_new_rows(
        ParquetWarehouse(spark, landing_dir),
        QUARANTINED_DOCUMENTS,
        validated.where(~is_valid).drop("records"),
    )
    return (
        validated.where(is_valid)
        .groupBy("dataset", "competition_code")
        .agg(
            count("*").alias("documents"),
            F.sum("records").alias("records"),
            F.max("run_at").alias("last_run_at"),
        )
    )


def landing_folder_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the responses as JSON files to a new landing directory, then ingest it.

    The result has one row per dataset and competition code, with the number of valid documents, their record count
    and their latest run timestamp. Invalid documents go to the directory's quarantine table with the rejection reason.
    """
    responses = read_feeds(spark, data_dir)
    landing_dir = str(new_scratch_dir(spark, "landing"))
    run_concurrently(
        spark, lambda feed: write_landing(responses[feed], feed, landing_dir), FEEDS
    )
    return ingest_landing(spark, landing_dir)
