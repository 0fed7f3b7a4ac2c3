"""Sharding by weighted rendezvous hashing (Thaler and Ravishankar, 1998; Schindelhauer and Schomaker, 2005).

Each shard is scored by hashing its id with the record's key, and the highest score wins. Scores do not depend on
which other shards exist, so adding a shard only moves records to it, and removing one only moves its own records.
"""

from __future__ import annotations

from collections.abc import Sequence
from math import isfinite

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_max,
    col,
    lit,
    ln,
    shiftrightunsigned,
    struct,
    transform,
    xxhash64,
)

from touchline.llm.offsets import SlicedOrder, shuffled_order, with_offset

EIGHT_EQUAL_SHARDS = (1.0,) * 8


def assign_shard(key: Column, weights: Sequence[float]) -> Column:
    """Return a key's zero-based shard id. Shard `i` gets keys in proportion to `weights[i]`; weight 0 disables it.

    Keys are hashed as strings, so widening the key type does not change assignments. Null is a valid key.
    """
    if not all(isfinite(weight) and weight >= 0 for weight in weights) or not any(
        weights
    ):
        raise ValueError(
            "Shard weights must be finite and not negative, and one must be positive"
        )

    def score_shard(weight: Column, shard: Column) -> Column:
        uniform = (
            shiftrightunsigned(xxhash64(key.cast("string"), shard), 12) + 0.5
        ) / float(1 << 52)
        return struct((weight / -ln(uniform)).alias("score"), shard.alias("shard"))

    return array_max(
        transform(lit([float(weight) for weight in weights]), score_shard)
    )["shard"]


def with_shards(
    docs: DataFrame,
    weights: Sequence[float] = EIGHT_EQUAL_SHARDS,
    key: str = "doc_id",
    order: SlicedOrder | None = None,
) -> DataFrame:
    """Add each document's `shard` and its `slot`, a contiguous zero-based position within that shard.

    Slots follow `order`, which defaults to a deterministic shuffle. Rows with the same key, including null, share a
    shard but get distinct slots. Assignment ignores the text, so duplicate texts are distributed like any other rows.
    Empty input produces empty output.
    """
    sharded = docs.withColumn("shard", assign_shard(col(key), weights))
    return with_offset(
        sharded, "slot", col("shard"), order or shuffled_order(docs), lit(1)
    )


def find_moved_documents(
    docs: DataFrame, old: Sequence[float], new: Sequence[float], key: str = "doc_id"
) -> DataFrame:
    """Return the documents reassigned by a change of weights, with their `old_shard` and `new_shard`."""
    assignments = docs.withColumns(
        {
            "old_shard": assign_shard(col(key), old),
            "new_shard": assign_shard(col(key), new),
        }
    )
    return assignments.where(col("old_shard") != col("new_shard"))


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write a new Parquet dataset partitioned by `shard`. A shard may span many tasks; its files are in slot order."""
    sharded.orderBy("shard", "slot").write.partitionBy("shard").parquet(path)
