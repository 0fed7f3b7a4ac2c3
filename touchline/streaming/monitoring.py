"""Streaming monitors for hourly feed health and pull completeness."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    bool_or,
    col,
    concat_ws,
    count,
    count_if,
    isnotnull,
    when,
    window,
)
from pyspark.sql.streaming import StreamingQuery

from touchline.feeds import FEEDS, PULL_KEY, Feed
from touchline.operators.keyed import union_with_label
from touchline.operators.validation import validate_responses, is_valid
from touchline.sources.responses import stream_feeds
from touchline.sources.warehouse import create_scratch_warehouse
from touchline.streaming.runner import StreamTarget, await_all
from touchline.tables import BIGINT, INT, TEXT, TIMESTAMP, Table

FEED_HEALTH = Table(
    "feed_health",
    key=("dataset", "window_start"),
    columns={
        "dataset": TEXT,
        "window_start": TIMESTAMP,
        "responses": BIGINT,
        "failed": BIGINT,
        "no_answer": BIGINT,
        "records": BIGINT,
    },
)

PULL_STATES = Table(
    "pull_states",
    key=PULL_KEY,
    columns={
        "competition_code": TEXT,
        "run_at": TIMESTAMP,
        "received": INT,
        "missing": TEXT,
        "state": TEXT,
    },
)


def build_response_events(responses: Mapping[Feed, DataFrame]) -> DataFrame:
    """Union all datasets into one streaming or batch DataFrame, replacing each body with its validation results."""
    validated_by_dataset = {
        feed.name: validate_responses(df, feed.only()).select(
            *PULL_KEY, isnotnull("body").alias("answered"), "records", "verdict"
        )
        for feed, df in responses.items()
    }
    return union_with_label("dataset", validated_by_dataset)


def aggregate_hourly_health(events_df: DataFrame) -> DataFrame:
    """Aggregate deduplicated response events by dataset and UTC hour. A response with no records fails the extract check."""
    return (
        events_df.dropDuplicates(["dataset", *PULL_KEY])
        .groupBy("dataset", window("run_at", "1 hour"))
        .agg(
            count("*").alias("responses"),
            count_if(col("records") == 0).alias("failed"),
            count_if(~col("answered")).alias("no_answer"),
            F.sum("records").alias("records"),
        )
        .withColumn("window_start", col("window.start"))
        .select(*FEED_HEALTH.columns)
    )


def pull_states(events_df: DataFrame) -> DataFrame:
    """Classify each pull as 'incomplete', 'ready' or 'rejected'. Duplicate response events have no effect."""
    received_flags = {feed.name: bool_or(col("dataset") == feed.name) for feed in FEEDS}
    received_count = sum(
        is_received.cast("int") for is_received in received_flags.values()
    )
    state = (
        when(received_count < len(FEEDS), "incomplete")
        .when(bool_and(is_valid()), "ready")
        .otherwise("rejected")
    )
    return events_df.groupBy(*PULL_KEY).agg(
        received_count.alias("received"),
        concat_ws(
            ",",
            *(when(~is_received, name) for name, is_received in received_flags.items()),
        ).alias("missing"),
        state.alias("state"),
    )


def start_feed_health_stream(
    responses: Mapping[Feed, DataFrame], target: StreamTarget
) -> StreamingQuery:
    return target.mirror(
        FEED_HEALTH, aggregate_hourly_health(build_response_events(responses))
    )


def start_pull_states_stream(
    responses: Mapping[Feed, DataFrame], target: StreamTarget
) -> StreamingQuery:
    return target.mirror(PULL_STATES, pull_states(build_response_events(responses)))


def stream_feed_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all datasets into counts of responses and extract failures per dataset and UTC hour.

    A redelivered response is counted once, however late the duplicate arrives. `no_answer` is the subset of `failed`
    where the API did not respond.
    """
    warehouse = create_scratch_warehouse(spark)
    await_all(
        [
            start_feed_health_stream(
                stream_feeds(spark, data_dir), StreamTarget(warehouse)
            )
        ]
    )
    return warehouse.read(FEED_HEALTH)


def stream_pull_assembly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each competition's four responses by pull as they arrive independently, and report which pulls are ready.

    Returns one row per pull. Its state is 'incomplete' while any dataset is `missing`, then 'ready' if all four
    responses are valid and 'rejected' otherwise.
    """
    warehouse = create_scratch_warehouse(spark)
    await_all(
        [
            start_pull_states_stream(
                stream_feeds(spark, data_dir), StreamTarget(warehouse)
            )
        ]
    )
    return warehouse.read(PULL_STATES)
