"""Season-level reports: data coverage in the warehouse and competitive balance."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    lit,
    nullif,
    sqrt,
    stddev_pop,
    struct,
    zeroifnull,
)

from touchline.operators.results import (
    SEASON_KEY,
    TEAM_SEASON_KEY,
    is_played,
    team_record_aggregates,
    results_by_team,
)
from touchline.sources.warehouse import read_table
from touchline.tables import FACT_MATCHES, STANDINGS_SNAPSHOT

# Variance of a single win/loss outcome decided by a fair coin flip.
_COIN_FLIP_VARIANCE = 0.25


def build_season_catalog(matches: DataFrame, standings: DataFrame) -> DataFrame:
    """Return the latest name, reported dates and data coverage of each season that has matches or standings.

    Rows whose competition or season id is null or the placeholder 0 are excluded, as they have no selectable season.
    Both inputs are pre-aggregated by their descriptive attributes, so picking the latest values only sorts a few rows.
    """
    has_valid_season_key = (col("competition_id") != 0) & (col("season_id") != 0)
    match_summary = (
        matches.where(has_valid_season_key)
        .groupBy(*SEASON_KEY, "competition_name")
        .agg(
            F.max("loaded_at").alias("loaded_at"),
            count("*").alias("matches"),
            count_if(is_played()).alias("played"),
            F.min("match_date").alias("first_date"),
            F.max("match_date").alias("last_date"),
        )
        .groupBy(*SEASON_KEY)
        .agg(
            F.max(struct("loaded_at", "competition_name")).alias("last_match"),
            F.sum("matches").alias("matches"),
            F.sum("played").alias("played"),
            F.min("first_date").alias("first_match_date"),
            F.max("last_date").alias("last_match_date"),
        )
    )
    season_attributes = ("competition_name", "season_start", "season_end")
    standings_summary = (
        standings.where(has_valid_season_key)
        .groupBy(*SEASON_KEY, *season_attributes)
        .agg(F.max("loaded_at").alias("loaded_at"))
        .groupBy(*SEASON_KEY)
        .agg(F.max(struct("loaded_at", *season_attributes)).alias("last_table"))
    )
    names = (
        nullif(col(source)["competition_name"], lit(""))
        for source in ("last_table", "last_match")
    )
    return match_summary.join(standings_summary, list(SEASON_KEY), "full").select(
        *SEASON_KEY,
        coalesce(*names).alias("competition_name"),
        "last_table.season_start",
        "last_table.season_end",
        zeroifnull("matches").alias("matches"),
        zeroifnull("played").alias("played"),
        "first_match_date",
        "last_match_date",
        col("last_table.loaded_at").alias("last_table_at"),
    )


def compute_season_balance(matches: DataFrame) -> DataFrame:
    """Compare each season's standard deviation of win rates (a draw is half a win) with that expected by chance."""
    win_rate = (col("won") + col("draw") / 2) / col("played")
    return (
        results_by_team(matches, *SEASON_KEY)
        .groupBy(*TEAM_SEASON_KEY)
        .agg(*team_record_aggregates("played", "won", "draw"))
        .groupBy(*SEASON_KEY)
        .agg(
            count("*").alias("teams"),
            avg("played").alias("matches_per_team"),
            F.max(win_rate).alias("best_share"),
            F.min(win_rate).alias("worst_share"),
            stddev_pop(win_rate).alias("spread"),
            sqrt(avg(_COIN_FLIP_VARIANCE / col("played"))).alias("chance_spread"),
        )
        .withColumn("imbalance", col("spread") / col("chance_spread"))
    )


def season_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the seasons available to a dashboard's league and season filters.

    The star schema has no competition or season dimension. This returns one row per season with stored matches or
    standings, with its current name, its dates, and how many of its stored matches have been played.
    """
    return build_season_catalog(
        read_table(spark, data_dir, FACT_MATCHES),
        read_table(spark, data_dir, STANDINGS_SNAPSHOT),
    )


def competitive_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how evenly matched each season's teams are, normalized for season length.

    One row per competition and season. `imbalance` is the Noll-Scully ratio: about 1 when results resemble coin
    flips, and higher when a few teams dominate.
    """
    return compute_season_balance(read_table(spark, data_dir, FACT_MATCHES))
