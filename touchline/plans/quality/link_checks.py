"""Post-load referential integrity checks, since the star schema does not enforce foreign keys."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from touchline.functions.dates import date_key
from touchline.operators.keyed import union_with_label, union_all, filter_not_null
from touchline.sources.warehouse import read_table
from touchline.tables import (
    DATE,
    DIM_DATES,
    DIM_SCORERS,
    DIM_TEAMS,
    FACT_MATCHES,
    STANDINGS_SNAPSHOT,
    STAR_SCHEMA,
    Table,
)

# Maps each dimension column to the foreign key columns that reference it.
_FOREIGN_KEYS = {
    (DIM_TEAMS, "team_id"): [
        (FACT_MATCHES, "home_team_id"),
        (FACT_MATCHES, "away_team_id"),
        (STANDINGS_SNAPSHOT, "team_id"),
        (DIM_SCORERS, "team_id"),
    ],
    (DIM_DATES, "full_date"): [(FACT_MATCHES, "match_date")],
}


def find_orphan_keys(tables: Mapping[Table, DataFrame]) -> DataFrame:
    """Return one row per foreign key column and value missing from its dimension, aggregating before the join."""

    def join_key(table: Table, column: str) -> Column:
        return (
            date_key(column) if table.type_of(column) == DATE else col(column)
        ).alias("missing_key")

    def find_orphans(dimension: Table, dim_column: str) -> DataFrame:
        references = {
            f"{table.name}.{column}": filter_not_null(tables[table], column).select(
                join_key(table, column), "loaded_at"
            )
            for table, column in _FOREIGN_KEYS[dimension, dim_column]
        }
        key_counts = (
            union_with_label("link", references)
            .groupBy("link", "missing_key")
            .agg(
                count("*").alias("row_count"),
                F.min("loaded_at").alias("first_loaded_at"),
            )
        )
        # Avoid an anti-join: the optimizer would push it below the aggregate and shuffle every fact row.
        dim_keys = tables[dimension].select(
            join_key(dimension, dim_column), lit(True).alias("known")
        )
        return (
            key_counts.join(dim_keys, "missing_key", "left")
            .where(col("known").isNull())
            .select(*key_counts.columns)
        )

    return union_all(
        find_orphans(dimension, dim_column) for dimension, dim_column in _FOREIGN_KEYS
    )


def orphan_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find teams and dates that are referenced by facts but missing from the dimensions.

    Returns one row per foreign key column and missing key, with the number of referencing rows and their earliest
    load time. Null foreign keys are ignored. Run `dimension_repair` to add the missing dimension rows.
    """
    return find_orphan_keys(
        {table: read_table(spark, data_dir, table) for table in STAR_SCHEMA}
    )
