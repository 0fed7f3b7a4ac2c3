"""Compact the warehouse into fewer, sorted Parquet files, so that lookups benefit from data skipping."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import count, lit, trunc

from touchline.functions.dates import to_utc_date
from touchline.operators.keyed import union_with_label
from touchline.operators.results import SEASON_KEY
from touchline.session import run_concurrently
from touchline.sources.warehouse import ParquetWarehouse, create_working_copy
from touchline.tables import FACT_MATCHES, SNAPSHOT_TABLES, STAR_SCHEMA, Table


def sort_order(table: Table) -> list[Column | str]:
    """Return a table's sort columns. They end with the key, so that even the largest league can be split across files."""
    if table in SNAPSHOT_TABLES:
        # Loads filter these tables on recent dates, and dashboards on a few competitions.
        return [
            trunc(to_utc_date("loaded_at"), "month"),
            "competition_id",
            "loaded_at",
            *table.key,
        ]
    return [*SEASON_KEY, *table.key] if table is FACT_MATCHES else [*table.key]


def compact(
    warehouse: ParquetWarehouse, tables: Collection[Table] = STAR_SCHEMA
) -> DataFrame:
    """Rewrite each existing table in its sort order without changing its data, and report row and file counts."""

    def compact_table(table: Table) -> DataFrame:
        original_df = warehouse.read(table)
        compacted_df = warehouse.replace(
            table,
            original_df.orderBy(sort_order(table)),
            note=warehouse.version(table).note,
        )
        return compacted_df.select(
            count("*").alias("row_count"),
            lit(len(original_df.inputFiles())).alias("files_before"),
            lit(len(compacted_df.inputFiles())).alias("files_after"),
        )

    existing_tables = [table for table in tables if warehouse.version(table)]
    if not existing_tables:
        raise FileNotFoundError(f"There are no tables to compact in {warehouse.root}")
    reports = run_concurrently(warehouse.spark, compact_table, existing_tables)
    return union_with_label(
        "table_name", {table.name: report for table, report in reports.items()}
    )


def warehouse_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact a copy of the warehouse into fewer files, sorted by the columns that loads and dashboards filter on.

    Every load and streaming micro-batch adds small files, each with rows from all competitions. After compaction, a
    filter on a competition or on recent dates skips most of a table. The result has one row per table.
    """
    return compact(create_working_copy(spark, data_dir, *STAR_SCHEMA))
