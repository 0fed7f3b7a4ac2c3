"""Aggregations of played matches by final score, calendar period, referee and club country."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_remove,
    avg,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    grouping_id,
    rank,
)

from touchline.functions.text import split_on_commas
from touchline.operators.keyed import skew_join
from touchline.operators.results import (
    implied_winner,
    match_goals,
    opponent_value,
    own,
    played_matches,
    team_record_aggregates,
    explode_team_results,
)
from touchline.operators.star import join_date_attributes, join_team_attributes
from touchline.sources.scratch import materialize
from touchline.sources.warehouse import read_table
from touchline.tables import DIM_DATES, DIM_TEAMS, FACT_MATCHES


def compute_scoreline_shares(matches: DataFrame) -> DataFrame:
    """Compute each scoreline's frequency per competition and overall. The windows run on pre-aggregated counts."""
    score_columns = ["home_goals", "away_goals"]
    counts = materialize(
        played_matches(matches)
        .withColumnsRenamed(
            {"home_score_fulltime": "home_goals", "away_score_fulltime": "away_goals"}
        )
        .groupBy("competition_id", *score_columns)
        .agg(count("*").alias("matches"))
    )
    total_matches = counts.select(F.sum("matches")).scalar()
    overall_counts = counts.groupBy(score_columns).agg(
        F.sum("matches").alias("matches")
    )
    overall_shares = overall_counts.select(
        *score_columns, (col("matches") / total_matches).alias("overall_share")
    )
    competition_window = Window.partitionBy("competition_id")
    return skew_join(counts, overall_shares, score_columns).select(
        *counts.columns,
        (col("matches") / F.sum("matches").over(competition_window)).alias("share"),
        "overall_share",
        rank()
        .over(competition_window.orderBy(desc("matches")))
        .alias("frequency_rank"),
    )


def aggregate_goals_by_calendar(matches: DataFrame, dates: DataFrame) -> DataFrame:
    """Cube goals by year, month and weekday. `rolled_up` is the grouping id bitmask (year 4, month 2, weekday 1).

    Matches are pre-aggregated by day, so the join and the cube process one row per date instead of every fact row.
    """
    dimensions = ("year", "month", "day_of_week")
    daily_totals = (
        played_matches(matches)
        .groupBy("match_date")
        .agg(count("*").alias("matches"), F.sum(match_goals()).alias("goals"))
    )
    return (
        join_date_attributes(daily_totals, dates, *dimensions)
        .cube(*dimensions)
        .agg(
            grouping_id().cast("int").alias("rolled_up"),
            F.sum("matches").alias("matches"),
            F.sum("goals").alias("goals"),
        )
        .select(
            "rolled_up",
            *dimensions,
            "matches",
            "goals",
            (col("goals") / col("matches")).alias("goals_per_match"),
        )
    )


def compute_referee_records(matches: DataFrame) -> DataFrame:
    """Aggregate match outcomes and goals per referee."""
    referee_names = array_remove(array_distinct(split_on_commas(col("referees"))), "")
    return (
        played_matches(matches)
        .withColumn("referee", explode(referee_names))
        .groupBy("referee")
        .agg(
            count("*").alias("matches"),
            count_distinct("competition_id").alias("competitions"),
            count_if(implied_winner() == "HOME_TEAM").alias("home_wins"),
            count_if(implied_winner() == "DRAW").alias("draws"),
            count_if(implied_winner() == "AWAY_TEAM").alias("away_wins"),
            avg(match_goals()).alias("goals_per_match"),
        )
    )


def compute_country_records(matches: DataFrame, teams: DataFrame) -> DataFrame:
    """Compute the record of each country's clubs against clubs from every other country."""
    enriched = join_team_attributes(
        played_matches(matches), teams, "home_team_id", home_country="country"
    )
    enriched = join_team_attributes(
        enriched, teams, "away_team_id", away_country="country"
    )
    home = col("home_country")
    away = col("away_country")
    return (
        explode_team_results(
            enriched.where((home != "") & (away != "") & (home != away))
        )
        .groupBy(
            own("country").alias("country"),
            opponent_value("country").alias("opponent_country"),
        )
        .agg(
            count_distinct("team_id").alias("teams"),
            *team_record_aggregates(
                "played", "won", "draw", "lost", "goals_for", "goals_against"
            ),
            avg("points").alias("points_per_match"),
        )
    )


def scoreline_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each final score's frequency in a competition with its frequency across all competitions.

    One row per competition and score, home goals first. Equally frequent scores have the same `frequency_rank`.
    """
    return compute_scoreline_shares(read_table(spark, data_dir, FACT_MATCHES))


def calendar_goal_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate goals by every combination of year, month and weekday from the date dimension.

    `rolled_up` identifies which of the three columns a row aggregates over. A null in any other grouping column
    means that the match date is missing from the dimension.
    """
    return aggregate_goals_by_calendar(
        read_table(spark, data_dir, FACT_MATCHES),
        read_table(spark, data_dir, DIM_DATES),
    )


def referee_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize results and goals per referee.

    The warehouse has no referee ids, so the exact name is the grouping key. A match counts once for each of its
    officials.
    """
    return compute_referee_records(read_table(spark, data_dir, FACT_MATCHES))


def country_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare countries by their clubs' results against clubs from other countries.

    One row per country and opponent country, so each match is counted from both sides. Domestic matches and matches
    involving a team with an unknown country are excluded.
    """
    return compute_country_records(
        read_table(spark, data_dir, FACT_MATCHES),
        read_table(spark, data_dir, DIM_TEAMS),
    )
