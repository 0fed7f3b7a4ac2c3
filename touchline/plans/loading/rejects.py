"""Load into tables that enforce length limits, routing violating rows to a reject table and loading the rest."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    count,
    count_if,
    explode,
    isnotnull,
    isnull,
    length,
    lit,
    raise_error,
    struct,
    to_json,
    when,
    zeroifnull,
)

from touchline.feeds import FEEDS, MATCHES, PULL_KEY, Feed
from touchline.operators.flatten import (
    explode_all_entries,
    pull_order_columns,
    get_responses_for_pulls,
)
from touchline.operators.incremental import append_new_rows
from touchline.operators.keyed import union_with_label, union_all
from touchline.plans.loading.whole_load import (
    OnFailure,
    plan_load,
    execute_load_plan,
    with_added_row_counts,
)
from touchline.session import run_concurrently
from touchline.sources.responses import read_feeds
from touchline.sources.scratch import ScratchSpace, materialize
from touchline.sources.warehouse import Warehouse, create_working_copy
from touchline.tables import DIM_DATES, INT, SNAPSHOT_TABLES, STAR_SCHEMA, TEXT, Table

_ENTRY_POSITION_COLUMNS = ("season", "table_no", "entry_no")

# Position columns that do not apply to an entry are 0. `row` holds all its mapped columns, untruncated, as a JSON object.
REJECTED_ROWS = Table(
    "rejected_rows",
    key=(*PULL_KEY, "table_name", *_ENTRY_POSITION_COLUMNS),
    columns={
        **MATCHES.raw.types_of(*PULL_KEY),
        "table_name": TEXT,
        **dict.fromkeys(_ENTRY_POSITION_COLUMNS, INT),
        "offending_columns": TEXT,
        "row": TEXT,
    },
)


def offending_columns(table: Table) -> Column:
    """Return the comma-separated names of columns over their length limit in code points, or an empty string if none."""
    return concat_ws(
        ",",
        *(
            when(length(name) > limit, name)
            for name, limit in table.length_limits.items()
        ),
    )


class ConstrainedWarehouse:
    """A warehouse wrapper that requires the star schema to exist and enforces length limits like `VARCHAR(n)`."""

    def __init__(self, warehouse: Warehouse):
        for table in STAR_SCHEMA:
            warehouse.read(table, must_exist=True)
        self._warehouse = warehouse

    def __getattr__(self, name: str) -> object:
        return getattr(self._warehouse, name)

    def append(self, table: Table, df: DataFrame) -> DataFrame:
        violations = offending_columns(table)
        length_error = raise_error(
            concat(lit(f"Too long for {table.name}: "), violations)
        )
        # Check in a column expression: unlike a filter, it is never pushed down below the steps that remove invalid rows.
        checked_df = df.withColumn(
            table.key[0],
            when(violations != "", length_error).otherwise(col(table.key[0])),
        )
        return self._warehouse.append(table, checked_df if table.length_limits else df)


@dataclass(frozen=True)
class LoadReports:
    """Load results: `by_pull` matches the `load_warehouse` report, and `by_table` has per-table counts for each loaded pull."""

    by_pull: DataFrame
    by_table: DataFrame


def load_with_rejects(
    responses: dict[Feed, DataFrame],
    warehouse: Warehouse,
    competitions: Sequence[str] | None = None,
    on_failure: OnFailure = OnFailure.PASS_OVER,
) -> LoadReports:
    """Load like `load_warehouse`, but write entries that exceed a length limit to the rejected_rows table.

    A rejected entry does not reserve its id, so a later valid entry with the same id can still load. Idempotent.
    """
    with ScratchSpace(warehouse.spark) as scratch:
        plan = plan_load(
            responses, warehouse, scratch, competitions, on_failure, with_dates=False
        )

        def validate_feed(feed: Feed) -> DataFrame:
            return scratch.save(
                _flag_rejects(
                    get_responses_for_pulls(plan.responses[feed], plan.loaded), feed
                )
            )

        entries = run_concurrently(warehouse.spark, validate_feed, FEEDS)
        rejects = (
            df.where(isnotnull("reject")).select("reject.*") for df in entries.values()
        )
        append_new_rows(warehouse, REJECTED_ROWS, union_all(rejects))
        candidates = {
            feed: _get_accepted_candidates(df, feed) for feed, df in entries.items()
        }
        entry_filters = {feed: offending_columns(feed.table) == "" for feed in FEEDS}
        written = execute_load_plan(
            replace(plan, offers=candidates, only=entry_filters), warehouse
        )
        by_table = materialize(_build_table_report(plan.loaded, entries, written))
    return LoadReports(with_added_row_counts(plan.pulls, written), by_table)


def _flag_rejects(responses: DataFrame, feed: Feed) -> DataFrame:
    """Return one candidate per entry, with its rejected_rows record in `reject` if it exceeds a length limit."""
    table = feed.table
    entries = explode_all_entries(responses, feed)
    mapped_row = struct(*(name for name in table.columns if name != "id"))
    reject = struct(
        *PULL_KEY,
        lit(table.name).alias("table_name"),
        *(
            (zeroifnull(name) if name in entries.columns else lit(0)).alias(name)
            for name in _ENTRY_POSITION_COLUMNS
        ),
        offending_columns(table).alias("offending_columns"),
        to_json(mapped_row, {"ignoreNullFields": "false", "timeZone": "UTC"}).alias(
            "row"
        ),
    )
    candidate_cols = (
        ["competition_id"]
        if table in SNAPSHOT_TABLES
        else [*pull_order_columns(entries), *table.key]
    )
    date_cols = ["adds_dates", "match_date", "matchday"] if feed is MATCHES else []
    return entries.select(
        *PULL_KEY,
        *candidate_cols,
        *date_cols,
        when(offending_columns(table) != "", reject).alias("reject"),
    )


def _get_accepted_candidates(entries: DataFrame, feed: Feed) -> DataFrame:
    accepted = entries.where(isnull("reject")).drop("reject")
    if feed.table in SNAPSHOT_TABLES:
        return accepted.groupBy(*PULL_KEY, "competition_id").agg(
            count("*").alias("row_count")
        )
    return accepted


def _build_table_report(
    pulls: DataFrame, entries: dict[Feed, DataFrame], written: dict[Table, DataFrame]
) -> DataFrame:
    join_keys = ["run_at", "competition_code", "table_name"]
    is_rejected = isnotnull("reject").alias("is_rejected")
    candidates = {
        feed.table.name: df.select(*PULL_KEY, is_rejected)
        for feed, df in entries.items()
    }
    dates = (
        entries[MATCHES]
        .where(isnull("reject") & isnotnull("match_date"))
        .select(*PULL_KEY, "match_date")
    )
    candidates[DIM_DATES.name] = dates.distinct().select(
        *PULL_KEY, lit(False).alias("is_rejected")
    )
    grouped_candidates = union_with_label("table_name", candidates).groupBy(join_keys)
    added_rows = union_with_label(
        "table_name",
        {table.name: df.select(*PULL_KEY) for table, df in written.items()},
    )
    return (
        pulls.select(*PULL_KEY, explode(lit(list(candidates))).alias("table_name"))
        .join(
            grouped_candidates.agg(
                count("*").alias("offered"), count_if("is_rejected").alias("rejected")
            ),
            join_keys,
            "left",
        )
        .join(
            added_rows.groupBy(join_keys).agg(count("*").alias("added")),
            join_keys,
            "left",
        )
        .fillna(0)
        .withColumn("skipped", col("offered") - col("rejected") - col("added"))
    )


def warehouse_load_with_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all valid pulls into a copy of the warehouse that enforces length limits, rejecting rows that exceed them.

    The result has one row per pull and table: the number of candidate entries (`offered`) and how many were
    `rejected`, `added` or `skipped` as already stored. For the date dimension, the candidates are the distinct dates
    of the accepted matches.
    """
    warehouse = ConstrainedWarehouse(create_working_copy(spark, data_dir, *STAR_SCHEMA))
    return load_with_rejects(read_feeds(spark, data_dir), warehouse).by_table
