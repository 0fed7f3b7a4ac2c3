"""Replay quarantined pulls once corrected responses have landed."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    every,
    isnull,
    lit,
    nullif,
    when,
)

from touchline.feeds import FEEDS, PULL_KEY, REDELIVERIES, Feed
from touchline.operators.keyed import (
    first_per_key,
    skew_join,
    union_all,
    filter_not_null,
)
from touchline.operators.validation import validate_responses, is_valid
from touchline.plans.loading.whole_load import (
    QUARANTINED_PULLS,
    OnFailure,
    plan_load,
    execute_load_plan,
    load_warehouse,
    with_added_row_counts,
)
from touchline.sources.responses import read_feeds
from touchline.sources.scratch import ScratchSpace, materialize
from touchline.sources.warehouse import Warehouse, read_table, create_working_copy
from touchline.tables import STAR_SCHEMA

_RESPONSE_KEY = (*PULL_KEY, "dataset")


def replay_quarantine(redeliveries: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Load and release each fully corrected pull, and report on every pull that was in quarantine.

    The earliest valid redelivery replaces a missing or invalid response; valid responses are never replaced. Pulls
    load in the order they became complete. They are deleted from quarantine last, so an interrupted replay can be rerun.
    """
    quarantined = warehouse.read(QUARANTINED_PULLS)
    with ScratchSpace(warehouse.spark) as scratch:
        valid_responses = scratch.save(
            _select_valid_responses(
                scratch.save(_with_is_valid(quarantined)), redeliveries
            )
        )
        is_complete = count_distinct("dataset") == len(FEEDS)
        pull_stats = valid_responses.groupBy(*PULL_KEY).agg(
            count_distinct(when(isnull("delivered_at"), col("dataset"))).alias("sound"),
            count("delivered_at").cast("int").alias("corrected"),
            when(is_complete, coalesce(F.max("delivered_at"), "run_at")).alias(
                "released_at"
            ),
        )
        pending_pulls = (
            quarantined.select(*PULL_KEY)
            .distinct()
            .join(pull_stats, list(PULL_KEY), "left")
            .fillna(0)
        )
        fault_count = (len(FEEDS) - col("sound")).cast("int").alias("faults")
        pulls = materialize(
            pending_pulls.select(*PULL_KEY, fault_count, "corrected", "released_at")
        )

        released_pulls = filter_not_null(pulls, "released_at").select(
            *PULL_KEY, "released_at"
        )
        replay_responses = skew_join(
            valid_responses, released_pulls, PULL_KEY, "left_semi"
        ).withColumn("season", nullif("season", lit(0)))
        responses = {
            feed: _filter_by_feed(replay_responses, feed).select(*feed.raw.columns)
            for feed in FEEDS
        }
        plan = plan_load(
            responses, warehouse, scratch, None, OnFailure.PASS_OVER, with_dates=True
        )
        candidates = {
            feed: skew_join(df, released_pulls, PULL_KEY)
            for feed, df in plan.offers.items()
        }
        written = execute_load_plan(
            replace(plan, offers=candidates, order=["released_at", *plan.order]),
            warehouse,
        )
        keys_to_delete = skew_join(
            quarantined.select(*QUARANTINED_PULLS.key),
            released_pulls,
            PULL_KEY,
            "left_semi",
        )
        warehouse.delete(QUARANTINED_PULLS, scratch.save(keys_to_delete))
    return with_added_row_counts(pulls, written)


def _select_valid_responses(originals: DataFrame, redeliveries: DataFrame) -> DataFrame:
    """For each pull and dataset, return the original responses if all are valid, else the earliest valid redelivery, if any."""
    valid_keys = (
        originals.groupBy(*_RESPONSE_KEY)
        .agg(every("is_valid").alias("is_sound"))
        .where("is_sound")
    )
    matched_redeliveries = skew_join(
        redeliveries, originals.select(*PULL_KEY).distinct(), PULL_KEY, "left_semi"
    )
    valid_redeliveries = _with_is_valid(
        skew_join(matched_redeliveries, valid_keys, _RESPONSE_KEY, "left_anti")
    ).where("is_valid")
    corrections = first_per_key(valid_redeliveries, _RESPONSE_KEY, ["delivered_at"])
    return skew_join(originals, valid_keys, _RESPONSE_KEY, "left_semi").unionByName(
        corrections, allowMissingColumns=True
    )


def _with_is_valid(responses: DataFrame) -> DataFrame:
    """Add an `is_valid` column, validating each response against the feed named in `dataset`."""
    validated_dfs = (
        validate_responses(_filter_by_feed(responses, feed), feed.only())
        for feed in FEEDS
    )
    return union_all(
        df.select(*responses.columns, is_valid().alias("is_valid"))
        for df in validated_dfs
    )


def _filter_by_feed(responses: DataFrame, feed: Feed) -> DataFrame:
    return responses.where(col("dataset") == feed.name)


def quarantine_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all runs into a copy of the warehouse, then replay the quarantined pulls with the redelivered responses.

    The result has one row per quarantined pull: its `faults`, how many were `corrected`, when the last correction
    arrived (`released_at`, null while still in quarantine), and the number of rows it added to each table.
    """
    redeliveries = read_table(spark, data_dir, REDELIVERIES)
    warehouse = create_working_copy(spark, data_dir, *STAR_SCHEMA)
    load_warehouse(
        read_feeds(spark, data_dir), warehouse, on_failure=OnFailure.QUARANTINE
    )
    return replay_quarantine(redeliveries, warehouse)
