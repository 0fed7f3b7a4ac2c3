"""Materialize intermediate tables in the shared checkpoint directory, where they survive executor loss.

Materializing a table truncates its lineage, lets several steps reuse it, and gives the optimizer its actual size.
The size drives the join strategy: Spark broadcasts a table it knows is small and avoids shuffling the other side.
"""

from __future__ import annotations

import tempfile
from pathlib import Path
from threading import Lock

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.types import StructType

from touchline.sources.filesystem import ManagedFolder

CHECKPOINT_DIR = "spark.checkpoint.dir"

# This process's scratch directories, keyed by checkpoint directory.
_process_scratch_dirs: dict[str, ManagedFolder] = {}
_lock = Lock()


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint directory, falling back to the temp directory in local mode only."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"Set {CHECKPOINT_DIR} to a folder that all executors can reach"
        )
    return Path(tempfile.gettempdir()).as_uri()


def new_scratch_dir(spark: SparkSession, prefix: str) -> ManagedFolder:
    """Return a unique path under this process's scratch directory, which is deleted on application exit."""
    with _lock:
        base_dir = get_checkpoint_dir(spark)
        if base_dir not in _process_scratch_dirs:
            _process_scratch_dirs[base_dir] = ManagedFolder(
                spark, base_dir, f"touchline-{spark.sparkContext.applicationId}"
            )
            _process_scratch_dirs[base_dir].remove_at_exit()
        parent = _process_scratch_dirs[base_dir]
    return ManagedFolder(spark, str(parent), prefix)


def clear_scratch(spark: SparkSession) -> None:
    """Delete this process's scratch directory. Call only after all results have been read."""
    with _lock:
        scratch_dir = _process_scratch_dirs.pop(get_checkpoint_dir(spark), None)
    if scratch_dir:
        scratch_dir.remove()


def materialize(rows: DataFrame) -> DataFrame:
    """Write `rows` to a scratch table for lazily evaluated results. The table is kept until `clear_scratch`."""
    return ScratchSpace(rows.sparkSession).save(rows)


def materialize_with_metrics(
    rows: DataFrame, /, **aggregates: Column
) -> tuple[DataFrame, dict]:
    """Like `materialize`, but also compute whole-table aggregates in the same pass."""
    return ScratchSpace(rows.sparkSession).save_measured(rows, **aggregates)


class ScratchSpace:
    """Context manager for a job's temporary tables, which are deleted on exit."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._folders: list[ManagedFolder] = []

    def __enter__(self) -> ScratchSpace:
        return self

    def __exit__(self, *exc_info: object) -> None:
        self.keep_newest(0)

    def save(self, rows: DataFrame) -> DataFrame:
        """Write `rows` to a temporary Parquet table and read it back."""
        scratch_dir = new_scratch_dir(self._spark, "table")
        self._folders.append(scratch_dir)
        rows.write.parquet(str(scratch_dir))
        return self._spark.read.schema(rows.schema).parquet(str(scratch_dir))

    def save_measured(
        self, rows: DataFrame, /, **aggregates: Column
    ) -> tuple[DataFrame, dict]:
        """Like `save`, but also compute whole-table aggregates in the same pass."""
        observation = Observation()
        saved = self.save(
            rows.observe(
                observation, *(expr.alias(name) for name, expr in aggregates.items())
            )
        )
        return saved, observation.get

    def read_all(self, schema: StructType) -> DataFrame:
        """Read the union of all saved tables, for loops that save a partial result per iteration."""
        return self._spark.read.schema(schema).parquet(*map(str, self._folders))

    def keep_newest(self, count: int) -> None:
        """Delete all but the `count` most recently saved tables, for loops that only need their latest state."""
        while len(self._folders) > count:
            self._folders.pop(0).remove()
