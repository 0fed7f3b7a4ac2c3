"""Distributed prefix sums over groups of any size, with a single shuffle of the input rows.

The sort order is partitioned into slices, using a key computed from each row alone. Each slice is summed
independently, and a small table of slice totals provides its start offset.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    input_file_block_start,
    input_file_name,
    lit,
    monotonically_increasing_id,
    shiftright,
    struct,
    xxhash64,
)

from touchline.llm.frames import unique_column_name

_PARTITION_CONFIG_KEYS = (
    "spark.sql.shuffle.partitions",
    "spark.sql.adaptive.coalescePartitions.initialPartitionNum",
)


@dataclass(frozen=True)
class SlicedOrder:
    """A two-level sort order: by `slice`, then by `within`. Each slice is sorted by a single task."""

    slice: Column
    within: Column


def shuffled_order(docs: DataFrame, seed: int = 0) -> SlicedOrder:
    """Return a deterministic pseudorandom order based on a hash of the id and text.

    The number of slices scales with the shuffle partition count, which does not affect the order.
    """
    num_partitions = max(
        int(docs.sparkSession.conf.get(key) or 1) for key in _PARTITION_CONFIG_KEYS
    )
    row_hash = xxhash64(lit(seed), "doc_id", "text")
    return SlicedOrder(
        shiftright(row_hash, 64 - (4 * num_partitions).bit_length()),
        struct(row_hash, "doc_id"),
    )


def file_order() -> SlicedOrder:
    """Order rows by file name, then by position in the file. Only valid for rows read directly from files."""
    return SlicedOrder(
        input_file_name(),
        struct(input_file_block_start(), monotonically_increasing_id()),
    )


def with_offset(
    df: DataFrame, output_col: str, group_key: Column, order: SlicedOrder, size: Column
) -> DataFrame:
    """Add `output_col`, the total `size` of preceding rows with the same `group_key`. Null keys form one group."""
    key_col, sort_col, value_col, start_col = (
        unique_column_name(df, name) for name in ("slice", "within", "amount", "before")
    )
    sliced = df.withColumns(
        {
            key_col: struct(group_key.alias("group"), order.slice.alias("slice")),
            sort_col: order.within,
            value_col: size,
        }
    )
    group_window = Window.partitionBy(col(key_col)["group"]).orderBy(
        col(key_col)["slice"]
    )
    slice_window = (
        Window.partitionBy(key_col)
        .orderBy(sort_col)
        .rowsBetween(Window.unboundedPreceding, 0)
    )

    slice_totals = sliced.groupBy(key_col).agg(F.sum(value_col).alias(value_col))
    slice_offsets = slice_totals.select(
        key_col, (F.sum(value_col).over(group_window) - col(value_col)).alias(start_col)
    )
    local_offsets = sliced.withColumn(
        value_col, F.sum(value_col).over(slice_window) - col(value_col)
    )
    return (
        local_offsets.join(slice_offsets, key_col)
        .withColumn(output_col, col(start_col) + col(value_col))
        .drop(key_col, sort_col, value_col, start_col)
    )
