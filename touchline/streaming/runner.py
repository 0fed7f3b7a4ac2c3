"""Run a `foreachBatch` handler over a stream, with checkpointing."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from touchline.sources.warehouse import ParquetWarehouse
from touchline.tables import Table

BatchHandler = Callable[[DataFrame, ParquetWarehouse], object]

_AQE_ENABLED_KEY = "spark.sql.adaptive.enabled"


@dataclass(frozen=True)
class StreamTarget:
    """The warehouse that stores the output and checkpoints of streaming queries.

    With a trigger `interval` such as '1 minute', queries run indefinitely; without one, they process all available
    data and stop.
    """

    warehouse: ParquetWarehouse
    interval: str | None = None

    def start(
        self, name: str, stream_df: DataFrame, handler: BatchHandler
    ) -> StreamingQuery:
        """Start a query that applies `handler` to each micro-batch, resuming from the checkpoint for `name`.

        For a streaming aggregation, each micro-batch contains only the updated groups.
        """
        root = self.warehouse.root

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            # A stateful stream disables AQE in its session, but the handler's joins rely on it.
            conf = batch_df.sparkSession.conf
            previous_aqe_setting = conf.get(_AQE_ENABLED_KEY)
            conf.set(_AQE_ENABLED_KEY, "true")
            try:
                handler(batch_df, ParquetWarehouse(batch_df.sparkSession, root))
            finally:
                conf.set(_AQE_ENABLED_KEY, previous_aqe_setting)

        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        writer = (
            stream_df.writeStream.outputMode("update")
            .foreachBatch(process_batch)
            .trigger(**trigger)
        )
        return writer.option("checkpointLocation", f"{root}/progress/{name}").start()

    def mirror(self, table: Table, aggregated_df: DataFrame) -> StreamingQuery:
        """Keep `table` in sync with a streaming aggregation by upserting on the table's key."""
        return self.start(
            table.name,
            aggregated_df,
            lambda updates_df, warehouse: warehouse.merge(table, updates_df),
        )


def await_all(queries: Iterable[StreamingQuery]) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error."""
    active_queries = list(queries)
    try:
        while active_queries:
            active_queries = [
                query
                for query in active_queries
                if not query.awaitTermination(timeout=1)
            ]
    finally:
        for query in active_queries:
            query.stop()
