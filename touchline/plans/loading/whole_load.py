"""End-to-end load: validate every pull, flatten it and load it into the five tables of the star schema.

The result is equivalent to processing runs sequentially and, within a run, one competition at a time. Since order only
determines which response supplies a key, each table is instead loaded by a single plan over all pulls, so the number
of Spark jobs is independent of the number of competitions.
"""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass, field
from enum import Enum

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_position,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    lit,
    when,
    zeroifnull,
)

from touchline.feeds import DEFAULT_COMPETITIONS, FEEDS, MATCHES, PULL_KEY, Feed
from touchline.functions.dates import to_utc_date
from touchline.operators.flatten import get_responses_for_pulls
from touchline.operators.incremental import (
    append_dates,
    append_candidates,
    append_snapshots,
    append_new_rows,
    build_candidates,
)
from touchline.operators.keyed import Order, union_with_label, skew_join
from touchline.operators.validation import validate_pulls
from touchline.session import run_concurrently
from touchline.sources.responses import read_feeds
from touchline.sources.scratch import ScratchSpace, materialize
from touchline.sources.warehouse import (
    Warehouse,
    create_scratch_warehouse,
    create_working_copy,
)
from touchline.tables import (
    DIM_DATES,
    DIM_SCORERS,
    INT,
    SNAPSHOT_TABLES,
    STAR_SCHEMA,
    TEXT,
    Table,
)

# `season` is the requested season for historical match requests, and 0 otherwise.
QUARANTINED_PULLS = Table(
    "quarantined_pulls",
    key=(*PULL_KEY, "dataset", "season"),
    columns={
        **MATCHES.raw.types_of(*PULL_KEY),
        "dataset": TEXT,
        "season": INT,
        "reason": TEXT,
        "body": TEXT,
    },
)

ADDED_COLUMNS = {
    **{feed.table: f"{feed.name}_added" for feed in FEEDS},
    DIM_DATES: "dates_added",
}


class OnFailure(Enum):
    """How a failed pull (one with a missing or invalid response) affects the rest of its run."""

    STOP_RUN = (
        "stop-run"  # Later pulls of the run are skipped, and the run adds no dates.
    )
    PASS_OVER = "pass-over"  # The other pulls load as usual.
    QUARANTINE = "quarantine"  # Like PASS_OVER, but the response bodies are stored with the failure reason.


@dataclass(frozen=True)
class LoadPlan:
    """Validation results: the outcome of all `pulls`, those to be `loaded`, and their candidate rows (`offers`).

    `loaded` and `offers` include the `adds_dates` flag. `order` sets the precedence of candidates. If `only` has a
    filter for a feed, that feed's candidates cover only the matching entries.
    """

    responses: Mapping[Feed, DataFrame]
    pulls: DataFrame
    loaded: DataFrame
    offers: Mapping[Feed, DataFrame]
    order: Order
    only: Mapping[Feed, Column] = field(default_factory=dict)


def load_warehouse(
    responses: Mapping[Feed, DataFrame],
    warehouse: Warehouse,
    competitions: Sequence[str] | None = None,
    on_failure: OnFailure = OnFailure.STOP_RUN,
    tables: Collection[Table] = STAR_SCHEMA,
) -> DataFrame:
    """Load `tables` and report each pull's `outcome`, `reason`, `run_ok` and added row count per table.

    Each run processes `competitions` in the given order, or by default all competitions ordered by code. The load is
    insert-only and idempotent: a rerun adds only the rows that an interrupted attempt did not write.
    """
    with ScratchSpace(warehouse.spark) as scratch:
        plan = plan_load(
            responses,
            warehouse,
            scratch,
            competitions,
            on_failure,
            with_dates=DIM_DATES in tables,
        )
        return with_added_row_counts(
            plan.pulls, execute_load_plan(plan, warehouse, tables)
        )


def plan_load(
    responses: Mapping[Feed, DataFrame],
    warehouse: Warehouse,
    scratch: ScratchSpace,
    competitions: Sequence[str] | None,
    on_failure: OnFailure,
    with_dates: bool,
) -> LoadPlan:
    """Validate every pull and quarantine failures if requested. The plan's candidates are backed by `scratch` tables."""
    competition_order = col("competition_code")
    if competitions is not None:
        responses = {
            feed: df.where(competition_order.isin(*competitions))
            for feed, df in responses.items()
        }
        competition_order = array_position(
            lit(list(competitions)).cast("array<string>"), competition_order
        )

    def stage_candidates(feed: Feed) -> DataFrame:
        return scratch.save(build_candidates(responses[feed], feed, with_dates))

    candidates = run_concurrently(warehouse.spark, stage_candidates, FEEDS)
    validated_pulls = validate_pulls(
        {feed: _get_response_verdicts(df) for feed, df in candidates.items()}
    )
    pulls = materialize(
        _decide_outcomes(validated_pulls, competition_order, on_failure)
    )
    if on_failure is OnFailure.QUARANTINE:
        _quarantine_failed_pulls(responses, pulls, warehouse)
    adds_dates = col("run_ok") | lit(on_failure is not OnFailure.STOP_RUN)
    pulls_to_load = pulls.where(col("outcome") == "loaded").select(
        *PULL_KEY, adds_dates.alias("adds_dates")
    )
    accepted_candidates = {
        feed: skew_join(df, pulls_to_load, PULL_KEY) for feed, df in candidates.items()
    }
    return LoadPlan(
        responses,
        pulls,
        pulls_to_load,
        accepted_candidates,
        order=["run_at", competition_order],
    )


def execute_load_plan(
    plan: LoadPlan, warehouse: Warehouse, tables: Collection[Table] = STAR_SCHEMA
) -> dict[Table, DataFrame]:
    """Load the plan's candidates into `tables` and return the rows added to each table, with their pull keys."""

    def load_feed(feed: Feed) -> DataFrame:
        append_args = (
            warehouse,
            feed,
            plan.responses[feed],
            plan.offers[feed],
            plan.order,
        )
        if feed.table in SNAPSHOT_TABLES:
            return append_snapshots(*append_args, only=plan.only.get(feed))
        return append_candidates(*append_args)

    written_by_feed = run_concurrently(
        warehouse.spark, load_feed, [feed for feed in FEEDS if feed.table in tables]
    )
    written = {feed.table: df for feed, df in written_by_feed.items()}
    # Load the date dimension last so that it never contains dates from matches that failed to load.
    if DIM_DATES in tables:
        written[DIM_DATES] = append_dates(
            warehouse, plan.offers[MATCHES].where("adds_dates"), plan.order
        )
    return written


def all_runs_ok(report: DataFrame) -> bool:
    return report.where(~col("run_ok")).isEmpty()


def _get_response_verdicts(candidates: DataFrame) -> DataFrame:
    """Return each response's `verdict`. All candidates from a response share it, so only the first is needed."""
    if "entry_no" in candidates.columns:
        candidates = candidates.where(col("entry_no").isNull() | (col("entry_no") == 1))
    return candidates.select(*PULL_KEY, "verdict")


def _decide_outcomes(
    pulls: DataFrame, competition_order: Column, on_failure: OnFailure
) -> DataFrame:
    is_failed = col("reason").isNotNull()
    first_failures = pulls.groupBy("run_at").agg(
        F.min(when(is_failed, competition_order)).alias("first_failure")
    )
    outcome = when(is_failed, "failed")
    if on_failure is OnFailure.STOP_RUN:
        outcome = when(competition_order > col("first_failure"), "skipped").when(
            is_failed, "failed"
        )
    return skew_join(pulls, first_failures, ["run_at"]).select(
        *PULL_KEY,
        outcome.otherwise("loaded").alias("outcome"),
        "reason",
        col("first_failure").isNull().alias("run_ok"),
    )


def _quarantine_failed_pulls(
    responses: Mapping[Feed, DataFrame], pulls: DataFrame, warehouse: Warehouse
) -> DataFrame:
    failed_pulls = pulls.where(col("outcome") == "failed").select(*PULL_KEY, "reason")

    def get_response_bodies(feed: Feed) -> DataFrame:
        season = zeroifnull("season") if feed is MATCHES else lit(0)
        return get_responses_for_pulls(
            responses[feed].select(*PULL_KEY, season.alias("season"), "body"),
            failed_pulls,
        )

    quarantine_rows = union_with_label(
        "dataset", {feed.name: get_response_bodies(feed) for feed in responses}
    )
    return append_new_rows(warehouse, QUARANTINED_PULLS, quarantine_rows)


def with_added_row_counts(
    pulls: DataFrame, written: Mapping[Table, DataFrame]
) -> DataFrame:
    """Add columns with the number of rows each pull added to each table."""
    added_rows = union_with_label(
        "table", {table.name: df.select(*PULL_KEY) for table, df in written.items()}
    )
    counts = added_rows.groupBy(*PULL_KEY).agg(
        *(
            count_if(col("table") == table.name).alias(column)
            for table, column in ADDED_COLUMNS.items()
        )
    )
    return pulls.join(counts, ["run_at", "competition_code"], "left").fillna(
        0, list(ADDED_COLUMNS.values())
    )


def summarize_by_outcome(report: DataFrame) -> DataFrame:
    """Aggregate a load report into pull counts and added row counts per outcome (loaded, failed or skipped)."""
    added_totals = (F.sum(column).alias(column) for column in ADDED_COLUMNS.values())
    return report.groupBy("outcome").agg(count("*").alias("pulls"), *added_totals)


def summarize_by_competition(report: DataFrame) -> DataFrame:
    """Aggregate a load report into total, passed and failed pull counts and added row counts per competition code."""
    return report.groupBy("competition_code").agg(
        count("*").alias("pulls"),
        count_if(col("outcome") == "loaded").alias("passed"),
        count_if(col("outcome") == "failed").alias("failed"),
        *(F.sum(column).alias(column) for column in ADDED_COLUMNS.values()),
    )


def count_rows_by_load_day(warehouse: Warehouse) -> DataFrame:
    """Count rows and distinct keys per table and UTC load date. The counts differ only if duplicates were written."""
    keys_by_table = {
        table.name: warehouse.read(table).select(
            (
                to_utc_date("loaded_at")
                if "loaded_at" in table.columns
                else lit(None).cast("date")
            ).alias("load_date"),
            col(table.key[0]).alias("key"),
        )
        for table in STAR_SCHEMA
    }
    return (
        union_with_label("table_name", keys_by_table)
        .groupBy("table_name", "load_date")
        .agg(count("*").alias("row_count"), count_distinct("key").alias("key_count"))
    )


def warehouse_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all runs into a copy of the warehouse. Each run stops at its first failing competition.

    The result has one row per pull. Within a run, pulls are 'loaded' in competition code order until one has
    'failed'; the rest are 'skipped', and that run adds nothing to the date dimension. The `_added` columns attribute
    each new row to its source pull.
    """
    return load_warehouse(
        read_feeds(spark, data_dir), create_working_copy(spark, data_dir, *STAR_SCHEMA)
    ).drop("reason")


def warehouse_load_isolated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all runs into a copy of the warehouse, quarantining failed pulls so that they do not block others.

    A failed pull's response bodies are written to quarantined_pulls with the reason, and none of its rows are loaded.
    The result has one row per competition code, with total and quarantined pull counts and the rows added per table.
    """
    warehouse = create_working_copy(spark, data_dir, *STAR_SCHEMA)
    report = load_warehouse(
        read_feeds(spark, data_dir), warehouse, on_failure=OnFailure.QUARANTINE
    )
    return (
        summarize_by_competition(report)
        .drop("passed")
        .withColumnRenamed("failed", "quarantined")
    )


def warehouse_load_selected(
    spark: SparkSession,
    data_dir: str,
    competitions: Sequence[str] = DEFAULT_COMPETITIONS,
) -> DataFrame:
    """Load selected competitions into an empty warehouse. Every code is reported, even if it has no pulls.

    This is an initial load that creates all five tables. Failed pulls do not block the others. If several pulls in a
    run contain the same team, match or date, the competition listed first takes precedence.
    """
    report = load_warehouse(
        read_feeds(spark, data_dir),
        create_scratch_warehouse(spark),
        competitions,
        OnFailure.PASS_OVER,
    )
    codes = array_distinct(lit(list(competitions)).cast("array<string>"))
    codes_df = spark.range(1, numPartitions=1).select(
        explode(codes).alias("competition_code")
    )
    return codes_df.join(
        summarize_by_competition(report).drop("failed"), "competition_code", "left"
    ).fillna(0)


def warehouse_load_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate recovery on a copy of the warehouse: stop a load before its last two tables, restart it, and count rows.

    The restart reruns the same load, which determines the remaining work from the warehouse state. The result has one
    row per table and load date, where `row_count` equals `key_count` unless duplicates were written.
    """
    responses = read_feeds(spark, data_dir)
    warehouse = create_working_copy(spark, data_dir, *STAR_SCHEMA)
    partial_load_tables = [
        table for table in STAR_SCHEMA if table not in (DIM_SCORERS, DIM_DATES)
    ]
    load_warehouse(
        responses, warehouse, on_failure=OnFailure.PASS_OVER, tables=partial_load_tables
    )
    load_warehouse(responses, warehouse, on_failure=OnFailure.PASS_OVER)
    return count_rows_by_load_day(warehouse)
