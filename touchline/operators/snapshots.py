"""Query helpers for the snapshot tables, which store a full copy of a list for each load."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, col, desc, lag, struct, when, zeroifnull

from touchline.functions.dates import to_utc_date
from touchline.operators.keyed import first_per_key, skew_join, filter_not_null
from touchline.sources.scratch import materialize


def filter_overall_standings(standings: DataFrame) -> DataFrame:
    """Keep the overall standings, excluding the home and away tables."""
    return standings.where(col("standing_type") == "TOTAL")


def get_latest_loads(snapshots: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the latest `loaded_at` per key, ignoring keys that contain nulls.

    The result is materialized so that, when small, it can be joined without shuffling the snapshot history.
    """
    return materialize(
        filter_not_null(snapshots, *keys)
        .groupBy(*keys)
        .agg(F.max("loaded_at").alias("loaded_at"))
    )


def filter_to_loads(snapshots: DataFrame, loads: DataFrame) -> DataFrame:
    """Keep the rows of the given `loads`. A semi-join avoids sending a competition's entire history to one task."""
    return skew_join(snapshots, loads, loads.columns, "left_semi")


def get_latest_rows(snapshots: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the most recently loaded row per key."""
    return first_per_key(snapshots, keys, [desc("loaded_at"), desc("id")])


def get_load_members(
    snapshots: DataFrame, loads: DataFrame, member_col: str
) -> DataFrame:
    """Return one row per load and `member_col`, such as a team or player id, keeping the last of any duplicates."""
    return first_per_key(
        filter_to_loads(snapshots, loads), [*loads.columns, member_col], [desc("id")]
    )


def daily_series(
    snapshots: DataFrame, keys: Sequence[str], *lag_cols: str
) -> DataFrame:
    """Return the latest row per key and UTC day (`snapshot_date`).

    The `before` struct holds the previous row's date and `lag_cols`. Rows are deduplicated to one per day first, so
    the size of each window partition is bounded by the number of days.
    """
    daily = get_latest_rows(
        snapshots.withColumn("snapshot_date", to_utc_date("loaded_at")),
        [*keys, "snapshot_date"],
    )
    window = Window.partitionBy(*keys).orderBy("snapshot_date")
    return daily.withColumn(
        "before", lag(struct("snapshot_date", *lag_cols)).over(window)
    )


def scorer_order() -> list[Column]:
    """Return the sort order for scorers: goals, then assists (both descending, null as 0), then player id."""
    return [zeroifnull("goals").desc(), zeroifnull("assists").desc(), asc("player_id")]


def goals_per_match() -> Column:
    """Compute a scorer's goals per match, or null unless `goals` is non-null and `played_matches` is positive."""
    return when(col("played_matches") > 0, col("goals") / col("played_matches"))
