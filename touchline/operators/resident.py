"""Cache a large, pre-partitioned DataFrame for iterative joins with a smaller, changing one."""

from __future__ import annotations

from pyspark.sql import DataFrame

_ROWS_PER_TASK = 4_000_000


class PartitionedCache:
    """Context manager that repartitions materialized `rows` by `key` once and persists them until exit.

    If an executor is lost, its partitions are recomputed from the materialized table.
    """

    def __init__(self, rows: DataFrame, key: str):
        self._tasks = max(
            rows.sparkSession.sparkContext.defaultParallelism,
            1 + rows.count() // _ROWS_PER_TASK,
        )
        self.rows = rows.repartition(self._tasks, key)
        self.key = key

    def __enter__(self) -> PartitionedCache:
        # Spark only uses a cached table's partitioning once the cache is populated.
        self.rows.persist().count()
        return self

    def __exit__(self, *exc_info: object) -> None:
        self.rows.unpersist()

    def join(self, other: DataFrame) -> DataFrame:
        """Join `other`, which must have one row per key. Only `other` is shuffled, and neither side is broadcast."""
        # If `other` had more partitions on this key, as an aggregate might, Spark would reshuffle the cached rows.
        copartitioned = other.repartition(self._tasks, self.key)
        return self.rows.join(copartitioned.hint("shuffle_hash"), self.key)
