"""SparkSession configuration and concurrent execution of independent Spark jobs."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

# These settings affect performance and memory use, not results.
DEFAULT_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Response bodies compress so well that even 1 MB of shuffle data is worth splitting across cores.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
    # Spark chooses broadcast joins by file size, but these tables are much larger in memory.
    "spark.sql.sources.fileCompressionFactor": "4",
    # A response body can reach 140 KB, so the default batch of 4096 rows could use half a gigabyte per task.
    "spark.sql.parquet.columnarReaderBatchSize": "512",
    # Python workers hold several batches at a time outside the JVM heap.
    "spark.sql.execution.arrow.maxBytesPerBatch": "32m",
    # The default encoding has no statistics, which prevents data skipping for filters on loaded_at.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Streams accept arbitrarily late responses, so state is never evicted and should be stored on disk.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # One load generates more classes than the default codegen cache holds, and every micro-batch reuses them.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Each stream has its own session. A shared class loader lets them reuse generated classes.
    "spark.sql.artifact.isolation.enabled": "false",
    # Recording the Python call site of every column expression takes longer than building the expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session, with `settings` overriding the defaults. `master` defaults to the launcher's."""
    builder = SparkSession.builder.appName("touchline").config(
        map={**DEFAULT_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def run_concurrently(
    spark: SparkSession, job: Callable[[Item], Result], items: Iterable[Item]
) -> dict[Item, Result]:
    """Run `job` concurrently for a small number of items, such as tables, so their stages share the cluster.

    Waits for all jobs to finish before returning or raising the first error.
    """
    with ThreadPoolExecutor() as pool:
        futures = {
            item: pool.submit(inheritable_thread_target(spark)(job), item)
            for item in items
        }
    return {item: future.result() for item, future in futures.items()}
