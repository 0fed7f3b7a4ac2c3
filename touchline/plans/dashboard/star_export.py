"""Export the star schema as plain Parquet tables for downstream reporting tools."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, lit, zeroifnull

from touchline.feeds import MATCHES
from touchline.operators.keyed import union_with_label
from touchline.plans.maintenance.upserts import merge_matches
from touchline.session import run_concurrently
from touchline.sources.publishing import PublishTransaction
from touchline.sources.scratch import materialize
from touchline.sources.warehouse import (
    ParquetWarehouse,
    Warehouse,
    get_output_warehouse,
    read_table,
    create_working_copy,
)
from touchline.tables import FACT_MATCHES, STAR_SCHEMA, Table


def publish_star_schema(
    source: Warehouse, root: str, tables: Collection[Table] = STAR_SCHEMA
) -> None:
    """Publish `tables` to `<root>/<name>.parquet`, partitioning matches by year.

    Previously published tables are preserved if a source table is missing.
    """

    def write_table(table: Table) -> None:
        transaction.write(
            table.name,
            source_dfs[table],
            partitioned_by=["year"] if table is FACT_MATCHES else [],
        )

    source_dfs = {table: source.read(table, must_exist=True) for table in tables}
    with PublishTransaction(source.spark, root) as transaction:
        run_concurrently(source.spark, write_table, tables)


def read_published_totals(spark: SparkSession, root: str) -> DataFrame:
    """Compute control totals per published table, and per year for matches, using a plain Parquet reader."""

    def read_metric_columns(table: Table) -> DataFrame:
        df = spark.read.parquet(f"{root}/{table.name}.parquet")
        is_fact = table is FACT_MATCHES
        goals = sum(
            zeroifnull(col(f"{side}_score_fulltime").cast("bigint"))
            for side in ("home", "away")
        )
        return df.select(
            (col("year") if is_fact else lit(None)).cast("int").alias("year"),
            col(table.key[0]).alias("key"),
            (col("loaded_at") if "loaded_at" in table.columns else lit(None))
            .cast("timestamp")
            .alias("loaded_at"),
            (goals if is_fact else lit(0)).alias("goals"),
        )

    return (
        union_with_label(
            "table_name",
            {table.name: read_metric_columns(table) for table in STAR_SCHEMA},
        )
        .groupBy("table_name", "year")
        .agg(
            count("*").alias("row_count"),
            count_distinct("key").alias("key_count"),
            F.max("loaded_at").alias("last_loaded_at"),
            F.sum("goals").alias("goals"),
        )
    )


def warehouse_publish(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Publish the star schema to fixed paths, upsert the feed's latest matches, and republish the fact table.

    The result has one row per publication, table and match year, read back as plain Parquet after each publication.
    `row_count` equals `key_count` unless a superseded row is still visible.
    """
    root = get_output_warehouse(spark, target).root
    responses = read_table(spark, data_dir, MATCHES.raw)

    def capture_totals(publication: int) -> DataFrame:
        return materialize(
            read_published_totals(spark, root).select(
                lit(publication).alias("publication"), "*"
            )
        )

    publish_star_schema(ParquetWarehouse(spark, data_dir), root)
    initial_totals = capture_totals(1)
    working_copy = create_working_copy(spark, root, FACT_MATCHES)
    merge_matches(responses, working_copy)
    publish_star_schema(working_copy, root, [FACT_MATCHES])
    return initial_totals.unionByName(capture_totals(2))
