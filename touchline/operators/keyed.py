"""Deduplication, top-N and join helpers that stay parallel under key skew."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    lit,
    row_number,
    timestamp_micros,
    unix_micros,
    xxhash64,
)

from touchline.sources.scratch import materialize

Order = Sequence[Column | str]

# A hash table of this many narrow rows takes tens of megabytes.
BROADCAST_ROWS = 250_000


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, dfs)


def union_with_label(label_col: str, dfs: Mapping[str, DataFrame]) -> DataFrame:
    """Union the DataFrames, prepending a `label_col` column with the name of each row's source."""
    return union_all(
        df.select(lit(name).alias(label_col), "*") for name, df in dfs.items()
    )


def filter_not_null(df: DataFrame, *columns: str) -> DataFrame:
    """Keep rows where all `columns` are non-null. Unlike `dropna`, this filter is pushed down to the scan."""
    return df.where(reduce(and_, (col(name).isNotNull() for name in columns)))


def top_per_key(
    df: DataFrame, keys: Order, order_by: Order, limit: int, rank_col: str = "place"
) -> DataFrame:
    """Return the first `limit` rows per key, with a 1-based row number in `rank_col`.

    Spark plans this filter as a window group limit before the shuffle (for limits up to 1000), so each task emits
    at most `limit` rows per key, regardless of its input size.
    """
    ranked = df.withColumn(
        rank_col, row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    )
    return ranked.where(col(rank_col) <= limit)


def first_per_key(df: DataFrame, keys: Order, order_by: Order) -> DataFrame:
    """Return the first row per key, with the same pre-shuffle limit as `top_per_key`."""
    return top_per_key(df, keys, order_by, 1, "_place").drop("_place")


def skew_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join so that adaptive query execution (AQE) can always split hot keys across tasks.

    Spark splits a skewed partition only if both sides come directly from a shuffle and no downstream step relies on
    the join's partitioning. Joining rows to their own group's aggregate breaks the first condition, and grouping
    by the join key afterwards breaks the second. An extra, derived join key restores both. A side that turns out
    to be small is still broadcast.
    """
    key_hash = xxhash64(*keys)
    joined = left.withColumn("_route", key_hash).join(
        right.withColumn("_route", key_hash), [*keys, "_route"], how
    )
    return joined.drop("_route")


def hint_shuffle_if_large(
    df: DataFrame, row_count: int, join_strategy: str = "merge"
) -> DataFrame:
    """Add a shuffle join hint to prevent a broadcast when `row_count` exceeds `BROADCAST_ROWS`.

    Spark estimates size from compressed bytes. Keys compress so well that millions fit under the broadcast threshold.
    """
    return df.hint(join_strategy) if row_count > BROADCAST_ROWS else df


def anti_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows of `left` whose key is not in `right`. Rows with a null key column are always kept."""
    return skew_join(left, right.select(*keys).distinct(), keys, "left_anti")


def key_range_filter(batch: DataFrame, keys: Sequence[str]) -> Column:
    """Build a predicate that checks all `keys` are within their min/max range in a materialized `batch`.

    The bounds are literals, so the scan of a large table skips data that cannot match, such as all older runs.
    """
    # Collect timestamps as epoch microseconds: Python would receive local times, which are ambiguous when DST ends.
    timestamp_cols = {name for name, dtype in batch.dtypes if dtype == "timestamp"}
    values = [unix_micros(key) if key in timestamp_cols else col(key) for key in keys]
    ranges = batch.select(
        [array(F.min(value), F.max(value)) for value in values]
    ).first()

    def to_literal(key: str, bound: object) -> Column:
        return timestamp_micros(lit(bound)) if key in timestamp_cols else lit(bound)

    predicates = (
        col(key).between(to_literal(key, low), to_literal(key, high))
        for key, (low, high) in zip(keys, ranges)
    )
    return reduce(and_, predicates)


def filter_to_batch_keys(
    df: DataFrame, batch: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Filter `df` to the keys in a materialized `batch`, which may be much smaller.

    Spark cannot broadcast the left side of a left or anti-join, and would shuffle all of `df` to join the batch.
    This semi-join puts the batch on the right side, where it is broadcast if small enough.
    """
    batch_size = batch.count()
    batch_keys = hint_shuffle_if_large(batch.select(*keys).distinct(), batch_size)
    return hint_shuffle_if_large(
        df.where(key_range_filter(batch, keys)).join(
            batch_keys, list(keys), "left_semi"
        ),
        batch_size,
    )


def lookup_join(
    batch: DataFrame, lookup_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Left join a materialized `batch` to a potentially much larger `lookup_df`. Both must have one row per key."""
    return batch.join(filter_to_batch_keys(lookup_df, batch, keys), list(keys), "left")


def find_duplicate_candidates(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return all rows that are duplicated on `columns`, plus rare false positives from hash collisions.

    Only the hashes are shuffled to find them, so an exact comparison can skip most of a table with few duplicates.
    """
    hashed = df.withColumn("_digest", xxhash64(*columns))
    duplicate_hashes = materialize(
        hashed.groupBy("_digest").count().where(col("count") > 1).select("_digest")
    )
    return skew_join(hashed, duplicate_hashes, ["_digest"], "left_semi").drop("_digest")
