"""Insert-only incremental loads: new keys for dimensions and facts, one snapshot per day for snapshot tables.

The feed resends entire seasons on every run, so most of its data is already stored. Loads therefore have two phases.
The first parses only the fields needed to identify candidate rows, such as ids, and determines which are new. The
second fully parses only the responses that contribute new rows.

Each load function handles any number of competitions and runs at once, returns the appended rows, and is idempotent
across reruns and restarts. `order_by` sets the precedence of responses, by default run time and then competition code.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    col,
    collect_list,
    count,
    greatest,
    lit,
    pmod,
    row_number,
    struct,
    timestamp_micros,
    unix_micros,
    when,
    xxhash64,
    zeroifnull,
)

from touchline.feeds import MATCHES, PULL_KEY, Feed
from touchline.functions.dates import (
    MICROS_PER_DAY,
    calendar_parts,
    date_key,
    to_utc_date,
    utc_floor,
)
from touchline.operators.documents import extract_fields
from touchline.operators.flatten import (
    explode_all_entries,
    explode_entries_with_verdict,
    explode_selected_entries,
    entry_order_columns,
    pull_order_columns,
    response_key,
    get_responses_for_pulls,
    spread,
)
from touchline.operators.keyed import (
    Order,
    first_per_key,
    filter_to_batch_keys,
    hint_shuffle_if_large,
    skew_join,
    filter_not_null,
    anti_join,
)
from touchline.operators.validation import validate_responses, is_valid
from touchline.sources.scratch import ScratchSpace
from touchline.sources.warehouse import Warehouse
from touchline.tables import BIGINT, DIM_DATES, SNAPSHOT_TABLES, TEXT, TIMESTAMP, Table

# Snapshot ids are allocated in this many independent hash buckets, which avoids a global sort.
_ID_STRIDE = 1024
# At most one snapshot is stored per value of this key.
_SNAPSHOT_KEY = ("competition_id", "load_day", "part")

RUN_ORDER = ("run_at", "competition_code")


def build_candidates(
    responses: DataFrame, feed: Feed, with_dates: bool = False
) -> DataFrame:
    """Build the load candidates for the feed's table, each with its response's pull key and `verdict`.

    Snapshot feeds yield one candidate per response, with `competition_id` and `row_count`. Other feeds yield one per
    entry, with its `entry_no` and id. If `with_dates` is set, matches also include `match_date` and `matchday`.
    """
    responses = spread(responses)
    if feed.table in SNAPSHOT_TABLES:
        pruned_feed = feed.only("competition_id")
        envelope = extract_fields(pruned_feed.envelope, feed.table, col("document"))
        validated = validate_responses(responses, pruned_feed).withColumns(envelope)
        return validated.select(*PULL_KEY, "verdict", *envelope, "row_count")
    columns = [*response_key(responses), "verdict", "entry_no", feed.checked_id]
    if with_dates and feed is MATCHES:
        return explode_entries_with_verdict(
            responses, feed.only("utc_date", "matchday")
        ).select(*columns, "match_date", "matchday")
    return explode_entries_with_verdict(responses, feed.only()).select(columns)


def build_valid_candidates(
    responses: DataFrame, feed: Feed, with_dates: bool = False
) -> DataFrame:
    """Build load candidates from the responses that pass both validation checkpoints."""
    return (
        build_candidates(responses, feed, with_dates).where(is_valid()).drop("verdict")
    )


def append_candidates(
    warehouse: Warehouse,
    feed: Feed,
    responses: DataFrame,
    candidates: DataFrame,
    order_by: Order = RUN_ORDER,
    small_batch: bool = False,
) -> DataFrame:
    """Append the new rows among the `candidates` of valid responses, keeping the first entry per key.

    With `small_batch`, the candidates are expected to be materialized and much smaller than the target table.
    """
    table = feed.table
    if table in SNAPSHOT_TABLES:
        return append_snapshots(warehouse, feed, responses, candidates, order_by)
    existing = (
        filter_to_batch_keys(warehouse.read(table), candidates, table.key)
        if small_batch
        else warehouse.read(table)
    )
    deduplicated = first_per_key(
        candidates, table.key, [*order_by, *pull_order_columns(candidates)]
    )
    with ScratchSpace(warehouse.spark) as scratch:
        entries = explode_selected_entries(
            responses, feed, _filter_new_rows(deduplicated, existing, table), scratch
        )
        return warehouse.append(table, entries.select(*table.columns, *PULL_KEY))


def append_new_rows(warehouse: Warehouse, table: Table, df: DataFrame) -> DataFrame:
    """Append the rows whose key is not yet in the table. `df` must have one row per key."""
    return warehouse.append(table, _filter_new_rows(df, warehouse.read(table), table))


def build_date_rows(matches: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Build a date dimension row for each row with a non-null `match_date`, with `passthrough_cols` first."""
    attributes = {
        "date_id": date_key("match_date"),
        "full_date": col("match_date"),
        **calendar_parts("match_date"),
    }
    return (
        filter_not_null(matches, "match_date")
        .withColumns(attributes)
        .select(*passthrough_cols, *DIM_DATES.columns)
    )


def append_dates(
    warehouse: Warehouse, candidates: DataFrame, order_by: Order = RUN_ORDER
) -> DataFrame:
    """Append new dates from the candidate matches. Each takes its matchday from the first entry with that date."""
    dates = build_date_rows(candidates, *candidates.drop(*DIM_DATES.columns).columns)
    # Safe to broadcast: the date dimension has at most 366 rows per year, regardless of the number of matches.
    new_dates = _filter_new_rows(
        dates, warehouse.read(DIM_DATES), DIM_DATES, "broadcast"
    )
    deduplicated = first_per_key(
        new_dates, DIM_DATES.key, [*order_by, *pull_order_columns(candidates)]
    )
    return warehouse.append(
        DIM_DATES, deduplicated.select(*DIM_DATES.columns, *PULL_KEY)
    )


def reservations_of(table: Table) -> Table:
    """Define the table that tracks the responses accepted into a snapshot table and their reserved id ranges."""
    columns = {
        "first_id": BIGINT,
        "last_id": BIGINT,
        "competition_code": TEXT,
        "run_at": TIMESTAMP,
        "competition_id": BIGINT,
    }
    return Table(f"{table.name}_reservations", ("first_id",), columns)


def _filter_new_rows(
    df: DataFrame, existing: DataFrame, table: Table, join_strategy: str = "merge"
) -> DataFrame:
    """Return the rows whose key is not in `existing`.

    Only its key columns are read. Without the `join_strategy` hint, Spark would broadcast millions of keys.
    """
    # An anti-join would be pushed below the deduplication step and process every duplicate of a hot key.
    existing_keys = existing.select(*table.key, lit(True).alias("is_stored")).hint(
        join_strategy
    )
    return (
        df.join(existing_keys, list(table.key), "left")
        .where(col("is_stored").isNull())
        .drop("is_stored")
    )


def append_snapshots(
    warehouse: Warehouse,
    feed: Feed,
    responses: DataFrame,
    candidates: DataFrame,
    order_by: Order = RUN_ORDER,
    per: str | None = None,
    only: Column | None = None,
) -> DataFrame:
    """Append responses as snapshots, at most one per competition and UTC day. Null competition ids have no limit.

    `per` names a column whose values each form a separate snapshot and candidate. `only` is a filter on the
    entries; `row_count` must exclude the entries it drops.

    Snapshot rows have no natural key, so the table alone cannot show whether a response with no competition id was
    loaded. Accepted responses therefore reserve their ids in a separate table first, and count as loaded once their
    first id is in the snapshot table. Ids reserved by an attempt that fails between the two writes stay unused.
    """
    table = feed.table
    reservations = reservations_of(feed.table)
    reserved = warehouse.read(reservations)
    part_key = struct(per) if per else lit(0)
    max_reserved_subquery = reserved.select(zeroifnull(F.max("last_id"))).scalar()
    min_run_micros, max_reserved_id = candidates.select(
        unix_micros(F.min("run_at")), max_reserved_subquery
    ).first()
    start_day = utc_floor(timestamp_micros(lit(min_run_micros)), MICROS_PER_DAY)

    with ScratchSpace(warehouse.spark) as scratch:
        existing = _scan_existing_snapshots(
            warehouse.read(table).withColumn("part", part_key),
            start_day,
            max_reserved_id,
        )
        max_id = greatest(F.max("highest_id"), lit(max_reserved_id))
        existing, metrics = scratch.save_measured(
            existing, highest_id=max_id, rows=count("*")
        )
        existing = hint_shuffle_if_large(existing, metrics["rows"])
        without_competition = reserved.where(
            (col("run_at") >= start_day) & col("competition_id").isNull()
        )
        not_loaded = anti_join(
            candidates,
            without_competition.join(existing, "first_id", "left_semi"),
            PULL_KEY,
        )
        accepted = _first_per_new_snapshot_key(
            not_loaded.withColumn("part", part_key), existing, order_by
        )
        if per:
            accepted = accepted.groupBy(*PULL_KEY, "competition_id").agg(
                F.sum("row_count").alias("row_count"),
                collect_list("part").alias("accepted_parts"),
            )
        passthrough_cols = ["accepted_parts"] if per else []
        id_ranges = _with_id_range(accepted, metrics["highest_id"]).select(
            *reservations.columns, *passthrough_cols
        )
        pending = warehouse.append(reservations, id_ranges).select(
            *PULL_KEY, "first_id", *passthrough_cols
        )

        entries = explode_all_entries(get_responses_for_pulls(responses, pending), feed)
        if per:
            entries = entries.where(array_contains("accepted_parts", part_key))
        if only is not None:
            entries = entries.where(only)
        offset = (
            row_number()
            .over(Window.partitionBy(*PULL_KEY).orderBy(*entry_order_columns(feed)))
            .cast("bigint")
            - 1
        )
        with_ids = entries.withColumn("id", col("first_id") + offset * _ID_STRIDE)
        return warehouse.append(table, with_ids.select(*table.columns, *PULL_KEY))


def _scan_existing_snapshots(
    snapshots: DataFrame, start_day: Column, max_reserved_id: int
) -> DataFrame:
    """Read the existing snapshot keys and the ids that a load needs in a single scan.

    The ids are every possible `first_id` of a response with no competition id, and the highest id assigned outside
    this loader. Both bounds are literals, so predicate pushdown lets files and databases skip the remaining history.
    """
    is_recent = col("loaded_at") >= start_day
    filtered = snapshots.where(is_recent | (col("id") > max_reserved_id)).withColumns(
        {
            "load_day": to_utc_date("loaded_at"),
            "first_id": when(col("competition_id").isNull(), col("id")),
        }
    )
    keys = [
        when(is_recent, col(name)).alias(name) for name in (*_SNAPSHOT_KEY, "first_id")
    ]
    return filtered.groupBy(keys).agg(F.max("id").alias("highest_id"))


def _first_per_new_snapshot_key(
    candidates: DataFrame, existing: DataFrame, order_by: Order
) -> DataFrame:
    new_candidates = skew_join(
        candidates.withColumn("load_day", to_utc_date("run_at")),
        existing,
        _SNAPSHOT_KEY,
        "left_anti",
    )
    null_competition_key = when(col("competition_id").isNull(), struct(*PULL_KEY))
    return first_per_key(
        new_candidates, [*_SNAPSHOT_KEY, null_competition_key], order_by
    )


def _with_id_range(candidates: DataFrame, max_id: int) -> DataFrame:
    """Allocate `row_count` unused ids to each candidate, from `first_id` to `last_id` in steps of `_ID_STRIDE`."""
    bucket = pmod(xxhash64(*PULL_KEY), lit(_ID_STRIDE))
    cumulative_rows = F.sum("row_count").over(
        Window.partitionBy(bucket).orderBy(*PULL_KEY)
    )
    with_offsets = candidates.withColumns(
        {"lane_start": max_id + 1 + bucket, "end": cumulative_rows}
    )
    return with_offsets.withColumns(
        {
            "first_id": col("lane_start")
            + (col("end") - col("row_count")) * _ID_STRIDE,
            "last_id": col("lane_start") + (col("end") - 1) * _ID_STRIDE,
        }
    )
