"""Column profiles and approximate statistics using sketches, which need one pass and fixed memory per group."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    get,
    grouping,
    grouping_id,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    struct,
    when,
    xxhash64,
    year,
)
from pyspark.sql.types import BinaryType, StructField

from touchline.functions.dates import to_utc_date
from touchline.operators.keyed import union_with_label, filter_not_null
from touchline.operators.snapshots import goals_per_match
from touchline.sources.warehouse import get_output_warehouse, read_table
from touchline.tables import BIGINT, DIM_SCORERS, INT, STAR_SCHEMA, TEXT, Table

# 2 ** 14 HyperLogLog (HLL) registers give distinct counts with a standard error of 0.8%.
_REGISTER_BITS = 14
# The relative rank error of a percentile is at most 1 / accuracy.
_PERCENTILE_ACCURACY = 1000
_PERCENTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75, "p95": 0.95}

SCORER_SKETCHES = Table(
    "scorer_sketches",
    key=("nationality", "year"),
    columns={
        "nationality": TEXT,
        "year": INT,
        "row_count": BIGINT,
        "players": BinaryType(),
    },
)


def profile_columns(df: DataFrame) -> DataFrame:
    """Return each column's null count, empty string count, max length and approximate distinct count in one scan."""

    def project_hash_and_length(field: StructField) -> list[Column]:
        """Return the field's hash and length. HLL sketches only support dates and empty strings once hashed."""
        value = col(field.name)
        length = F.length(value) if field.dataType == TEXT else lit(None).cast("int")
        return [
            when(value.isNotNull(), xxhash64(value)).alias(field.name),
            length.alias(f"{field.name}_length"),
        ]

    def build_profile(field: StructField) -> Column:
        hashed = col(field.name)
        length = col(f"{field.name}_length")
        return struct(
            lit(field.name).alias("column_name"),
            count("*").alias("row_count"),
            count_if(hashed.isNull()).alias("null_count"),
            (
                count_if(length == 0)
                if field.dataType == TEXT
                else lit(None).cast("bigint")
            ).alias("empty_count"),
            F.max(length).alias("max_length"),
            hll_sketch_estimate(hll_sketch_agg(hashed, _REGISTER_BITS)).alias(
                "approx_distinct"
            ),
        )

    # Sketch aggregates run without codegen, so compute hashes and lengths in an earlier projection that uses it.
    hashed_df = df.select(
        [column for field in df.schema for column in project_hash_and_length(field)]
    )
    return hashed_df.agg(array(*map(build_profile, df.schema)).alias("columns")).select(
        inline("columns")
    )


def player_sketches(scorers: DataFrame) -> DataFrame:
    """Build an HLL sketch of player ids per nationality and UTC load year."""
    return scorers.groupBy(
        "nationality", year(to_utc_date("loaded_at")).alias("year")
    ).agg(
        count("*").alias("row_count"),
        hll_sketch_agg("player_id", _REGISTER_BITS).alias("players"),
    )


def estimate_distinct_players(sketches: DataFrame) -> DataFrame:
    """Merge `player_sketches` from any number of loads to estimate distinct players, cubed by nationality and year."""
    level = get(
        lit(["nationality_year", "nationality", "year", "all"]),
        grouping_id().cast("int"),
    )
    return (
        sketches.cube("nationality", "year")
        .agg(
            level.alias("level"),
            F.sum("row_count").alias("row_count"),
            hll_sketch_estimate(hll_union_agg("players")).alias("approx_players"),
        )
        .select("level", "nationality", "year", "row_count", "approx_players")
    )


def estimate_scoring_percentiles(scorers: DataFrame) -> DataFrame:
    """Estimate percentiles of goals per match over all scorer rows, per competition and overall."""
    rates = filter_not_null(
        scorers.select("competition_id", goals_per_match().alias("rate")), "rate"
    )
    return (
        rates.rollup("competition_id")
        .agg(
            when(grouping("competition_id") == 0, "competition")
            .otherwise("all")
            .alias("level"),
            count("*").alias("value_count"),
            percentile_approx(
                "rate", list(_PERCENTILES.values()), _PERCENTILE_ACCURACY
            ).alias("estimates"),
        )
        .select(
            "level",
            "competition_id",
            "value_count",
            *(
                col("estimates")[index].alias(name)
                for index, name in enumerate(_PERCENTILES)
            ),
        )
    )


def warehouse_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every column in the warehouse.

    One row per table and column. The row, null and empty string counts and the maximum length are exact; the distinct
    count is approximate, with a standard error below 1%.
    """
    profiles = {
        table.name: profile_columns(read_table(spark, data_dir, table))
        for table in STAR_SCHEMA
    }
    return union_with_label("table_name", profiles)


def approx_distinct_scorers(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write HLL sketches that can be merged with later loads, and estimate the number of distinct listed scorers.

    One row per nationality and load year, with subtotals for each and a grand total, identified by `level`.
    Distinct counts are not additive, but their sketches can be merged without rescanning the history.
    """
    sketches = player_sketches(read_table(spark, data_dir, DIM_SCORERS))
    return estimate_distinct_players(
        get_output_warehouse(spark, target).replace(SCORER_SKETCHES, sketches)
    )


def approx_scoring_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of listed scorers' goals per match, as a benchmark for players.

    One row per competition plus an overall row. Includes every scorer row with goals and matches, from all snapshots.
    """
    return estimate_scoring_percentiles(read_table(spark, data_dir, DIM_SCORERS))
