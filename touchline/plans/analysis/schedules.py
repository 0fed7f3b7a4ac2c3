"""Schedule analysis: strength of schedule, common opponents and fixture congestion."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    date_diff,
    lag,
    unix_date,
    when,
    zeroifnull,
)

from touchline.operators.keyed import skew_join, filter_not_null
from touchline.operators.results import (
    POINTS_FOR_WIN,
    SEASON_KEY,
    TEAM_SEASON_KEY,
    has_distinct_teams,
    is_played,
    team_record_aggregates,
    results_by_team,
    explode_team_results,
    sum_if,
)
from touchline.sources.scratch import materialize
from touchline.sources.warehouse import read_table
from touchline.tables import FACT_MATCHES

# Upcoming matches have a scheduled date; remaining matches also include postponed ones.
UPCOMING_STATUSES = ("SCHEDULED", "TIMED")
REMAINING_STATUSES = (*UPCOMING_STATUSES, "POSTPONED")
# Points are also still available from matches that have started but not finished.
UNDECIDED_STATUSES = (*REMAINING_STATUSES, "IN_PLAY", "PAUSED", "SUSPENDED")

_WORKLOAD_DAYS = 14


def compute_schedule_strength(matches: DataFrame) -> DataFrame:
    """Compute past and remaining opponents' mean points per match and maximum possible points, per team and season."""
    team_matches = get_played_and_upcoming_sides(matches, REMAINING_STATUSES)
    opponent_strengths = (
        results_by_team(matches, *SEASON_KEY)
        .groupBy(*SEASON_KEY, col("team_id").alias("opponent_id"))
        .agg(avg("points").alias("strength"))
    )
    is_remaining = col("to_come")
    strength = col("strength")
    points = sum_if(~is_remaining, "points")
    remaining_count = count_if(is_remaining)
    return (
        skew_join(
            team_matches, opponent_strengths, [*SEASON_KEY, "opponent_id"], "left"
        )
        .groupBy(*TEAM_SEASON_KEY)
        .agg(
            count_if(~is_remaining).alias("played"),
            remaining_count.alias("remaining"),
            points.alias("points"),
            (points + POINTS_FOR_WIN * remaining_count).alias("max_points"),
            avg(when(~is_remaining, strength)).alias("past_strength"),
            avg(when(is_remaining, strength)).alias("remaining_strength"),
        )
    )


def compute_title_status(matches: DataFrame) -> DataFrame:
    """Classify each team in an unfinished season as 'champion', 'contender' or 'out', based on points."""
    is_remaining = col("to_come")
    team_totals = materialize(
        get_played_and_upcoming_sides(matches, UNDECIDED_STATUSES)
        .groupBy(*TEAM_SEASON_KEY)
        .agg(
            sum_if(~is_remaining, "points").alias("points"),
            count_if(is_remaining).alias("remaining"),
        )
        .withColumn("max_points", col("points") + POINTS_FOR_WIN * col("remaining"))
    )
    unfinished_seasons = (
        team_totals.groupBy(*SEASON_KEY)
        .agg(
            F.max("points").alias("top_points"),
            F.max("remaining").alias("most_remaining"),
        )
        .where(col("most_remaining") > 0)
    )
    with_top_points = skew_join(team_totals, unfinished_seasons, SEASON_KEY)
    is_contender = col("max_points") >= col("top_points")
    contender_counts = with_top_points.groupBy(*SEASON_KEY).agg(
        count_if(is_contender).alias("contenders")
    )
    title_status = (
        when(~is_contender, "out")
        .when(col("contenders") == 1, "champion")
        .otherwise("contender")
    )
    return skew_join(with_top_points, contender_counts, SEASON_KEY).select(
        *team_totals.columns,
        (col("top_points") - col("points")).alias("points_behind"),
        "contenders",
        title_status.alias("state"),
    )


def get_played_and_upcoming_sides(
    matches: DataFrame, statuses: Sequence[str]
) -> DataFrame:
    """Apply `explode_team_results` to each season's played matches and to those in `statuses` (flagged `to_come`)."""
    is_remaining = col("status").isin(*statuses) & has_distinct_teams()
    return explode_team_results(
        filter_not_null(matches, *SEASON_KEY)
        .where(is_played() | is_remaining)
        .withColumn("to_come", is_remaining)
    )


def compute_common_opponent_records(matches: DataFrame) -> DataFrame:
    """For each upcoming match, count the teams' common opponents and compute each team's record against them.

    Only the team with fewer opponents is expanded to one row per opponent, and each is looked up for the other team.
    This bounds the join fan-out by the smaller opponent count, even if one team has a huge number of opponents.
    """
    pair_key = ["home_team_id", "away_team_id"]
    upcoming = matches.where(
        col("status").isin(*UPCOMING_STATUSES) & has_distinct_teams()
    ).select("match_id", *pair_key)
    head_to_head = materialize(
        results_by_team(matches)
        .groupBy("team_id", "opponent_id")
        .agg(count("*").alias("matches"), *team_record_aggregates("points"))
    )
    opponent_counts = head_to_head.groupBy("team_id").agg(count("*").alias("opponents"))

    def prefix_columns(df: DataFrame, prefix: str) -> DataFrame:
        return df.withColumnsRenamed(
            {name: f"{prefix}_{name}" for name in df.columns if name != "opponent_id"}
        )

    pairs = upcoming.select(pair_key).distinct()
    for side in ("home", "away"):
        pairs = skew_join(
            pairs, prefix_columns(opponent_counts, side), [f"{side}_team_id"]
        )
    is_home_expanded = col("home_opponents") <= col("away_opponents")
    expanded_team_id = when(is_home_expanded, col("home_team_id")).otherwise(
        col("away_team_id")
    )
    other_team_id = when(is_home_expanded, col("away_team_id")).otherwise(
        col("home_team_id")
    )
    pairs = pairs.withColumns(
        {"listed_team_id": expanded_team_id, "other_team_id": other_team_id}
    )

    candidates = skew_join(
        pairs, prefix_columns(head_to_head, "listed"), ["listed_team_id"]
    )
    common_records = skew_join(
        candidates,
        prefix_columns(head_to_head, "other"),
        ["other_team_id", "opponent_id"],
    )
    sums = {
        f"{side}_{metric}": F.sum(
            when(is_expanded, col(f"listed_{metric}")).otherwise(col(f"other_{metric}"))
        )
        for side, is_expanded in (
            ("home", is_home_expanded),
            ("away", ~is_home_expanded),
        )
        for metric in ("matches", "points")
    }
    totals = common_records.groupBy(pair_key).agg(
        count("*").alias("common_opponents"),
        *(total.alias(name) for name, total in sums.items()),
    )
    return (
        skew_join(upcoming, totals, pair_key, "left")
        .fillna(0)
        .select(*upcoming.columns, "common_opponents", *sums)
    )


def compute_workload(matches: DataFrame) -> DataFrame:
    """Compute each team's rest days before each match and its match count over the preceding 14 days.

    The window runs on one row per team and day, which bounds the partition size. The metrics are then joined back
    to the matches.
    """
    team_day_key = ["team_id", "match_date"]
    results = results_by_team(matches, "match_date").select(
        "match_id", *team_day_key, "points"
    )
    daily_counts = results.groupBy(team_day_key).agg(
        count("*").alias("matches"), F.min("match_id").alias("first_id")
    )
    team_window = Window.partitionBy("team_id").orderBy(unix_date("match_date"))
    metrics = {
        "rest_days": date_diff("match_date", lag("match_date").over(team_window)),
        "matches_last_14_days": zeroifnull(
            F.sum("matches").over(team_window.rangeBetween(-_WORKLOAD_DAYS, -1))
        ),
    }
    rest_days = when(col("match_id") == col("first_id"), col("rest_days")).otherwise(0)
    workload = skew_join(
        results, daily_counts.withColumns(metrics), team_day_key
    ).withColumn("rest_days", rest_days)
    return workload.select(*results.columns, *metrics)


def strength_of_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the strength of each team's past and remaining opponents, and its maximum possible points.

    One row per team and season. An opponent's strength is its points per match in that season; opponents that have
    not played yet are excluded from the averages.
    """
    return compute_schedule_strength(read_table(spark, data_dir, FACT_MATCHES))


def title_race(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which teams can still finish first in each season with matches remaining.

    One row per team and unfinished season. A team is 'out' if winning all its remaining matches would leave it below
    the leader's current points, 'champion' if all others are out, and otherwise a 'contender'. Points that rivals must
    take off each other are not accounted for, so a contender may already be mathematically eliminated. A match that
    is in play, paused or suspended counts as remaining.
    """
    return compute_title_status(read_table(spark, data_dir, FACT_MATCHES))


def common_opponents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview each upcoming match using both teams' results against common opponents.

    One row per scheduled match, with zeros if there are no common opponents. All competitions and seasons are
    included, so even teams that have never met can be compared.
    """
    return compute_common_opponent_records(read_table(spark, data_dir, FACT_MATCHES))


def fixture_congestion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each team's rest days and recent workload before every match, across leagues and cups.

    Two rows per played match with a known date, each with the points the team earned, so that fatigue can be
    correlated with results.
    """
    return compute_workload(read_table(spark, data_dir, FACT_MATCHES))
