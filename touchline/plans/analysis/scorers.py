"""Scorer trends over time. Snapshots hold cumulative season totals, so never sum rows across snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    desc,
    isnotnull,
    lit,
    max_by,
    struct,
    when,
    zeroifnull,
)

from touchline.functions.dates import to_utc_date
from touchline.operators.keyed import skew_join, filter_not_null
from touchline.operators.ordered import OrderedGroups, running_sum
from touchline.operators.results import SEASON_KEY, TEAM_SEASON_KEY
from touchline.operators.snapshots import (
    daily_series,
    get_latest_rows,
    get_load_members,
    get_latest_loads,
    filter_overall_standings,
)
from touchline.sources.scratch import materialize
from touchline.sources.warehouse import read_table
from touchline.tables import DIM_SCORERS, STANDINGS_SNAPSHOT

_PLAYER_SEASON_KEY = (*SEASON_KEY, "player_id")


def compute_scorer_deltas(scorers: DataFrame) -> DataFrame:
    """Compute each player's deltas since their previous snapshot date in the season; negative after a correction."""
    assists_added = zeroifnull("assists").cast("bigint") - zeroifnull("before.assists")
    return daily_series(
        filter_not_null(scorers, *SEASON_KEY, "goals"),
        _PLAYER_SEASON_KEY,
        "goals",
        "assists",
    ).select(
        *_PLAYER_SEASON_KEY,
        "snapshot_date",
        "team_id",
        "goals",
        col("before.snapshot_date").alias("previous_date"),
        (col("goals").cast("bigint") - col("before.goals")).alias("goals_added"),
        when(isnotnull("before"), assists_added).alias("assists_added"),
    )


def detect_team_changes(scorers: DataFrame) -> DataFrame:
    """Return the dates on which a player's team differs from their previous daily snapshot in the season."""
    return (
        daily_series(
            filter_not_null(scorers, *SEASON_KEY, "team_id"),
            _PLAYER_SEASON_KEY,
            "team_id",
            "goals",
        )
        .where(col("team_id") != col("before.team_id"))
        .select(
            *_PLAYER_SEASON_KEY,
            "player_name",
            col("before.team_id").alias("old_team_id"),
            col("team_id").alias("new_team_id"),
            col("before.snapshot_date").alias("last_day_with_old"),
            col("snapshot_date").alias("first_day_with_new"),
            col("before.goals").alias("goals_before_move"),
        )
    )


def compute_team_goal_shares(scorers: DataFrame, standings: DataFrame) -> DataFrame:
    """Compute players' shares of team goals from each season's latest scorer load and the standings as of that date."""
    latest_loads = get_latest_loads(scorers, SEASON_KEY)
    load_dates = latest_loads.select(
        *SEASON_KEY, to_utc_date("loaded_at").alias("list_day")
    )
    standings_to_date = skew_join(
        filter_overall_standings(standings), load_dates, SEASON_KEY
    ).where(to_utc_date("loaded_at") <= col("list_day"))
    team_goals = get_latest_rows(standings_to_date, TEAM_SEASON_KEY).select(
        *TEAM_SEASON_KEY, col("goals_for").alias("team_goals")
    )
    goal_share = when(col("team_goals") > 0, col("goals") / col("team_goals"))
    return skew_join(
        get_load_members(scorers, latest_loads, "player_id"),
        team_goals,
        TEAM_SEASON_KEY,
        "left",
    ).select(
        *_PLAYER_SEASON_KEY,
        "team_id",
        "goals",
        "team_goals",
        goal_share.alias("goal_share"),
    )


def compute_career_totals(scorers: DataFrame) -> DataFrame:
    """Sum each player's latest row per season and rank players by goals. Ties share a rank."""
    metrics = ("goals", "assists", "penalties", "played_matches")
    load_order = struct("loaded_at", "id")
    career_totals = materialize(
        get_latest_rows(filter_not_null(scorers, *SEASON_KEY), _PLAYER_SEASON_KEY)
        .groupBy("player_id")
        .agg(
            max_by("player_name", load_order).alias("player_name"),
            max_by("nationality", load_order).alias("nationality"),
            count("*").alias("campaigns"),
            count_distinct("competition_id").alias("competitions"),
            count_distinct("team_id").alias("teams"),
            *(F.sum(zeroifnull(name)).alias(name) for name in metrics),
        )
    )
    # Rank the distinct goal totals to avoid sorting the much larger set of players.
    goal_histogram = (
        career_totals.groupBy("goals").count().withColumn("ranking", lit("all_time"))
    )
    cumulative_counts = OrderedGroups(["ranking"], sized_by=goal_histogram).scan(
        goal_histogram, [desc("goals")], as_good=running_sum("count")
    )
    ranks = cumulative_counts.select(
        "goals", (col("as_good") - col("count") + 1).alias("all_time_rank")
    )
    return skew_join(career_totals, ranks, ["goals"]).select(
        *career_totals.columns, "all_time_rank"
    )


def scorer_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the goals and assists that scorers added between snapshots.

    One row per player, season and UTC snapshot date. The deltas are null on a player's first date, which has no
    previous snapshot.
    """
    return compute_scorer_deltas(read_table(spark, data_dir, DIM_SCORERS))


def player_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report listed scorers who changed teams during a season.

    One row per transfer, with the snapshot dates before and after it and the goals scored until then. A snapshot
    shows a player's full season total under their current team, but these goals were not scored for that team.
    """
    return detect_team_changes(read_table(spark, data_dir, DIM_SCORERS))


def scorer_team_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each listed player's share of their team's goals.

    One row per player in each season's latest scorer snapshot. A share can exceed 1 if the player's total includes
    goals for a previous team, or if the standings are older than the scorer snapshot.
    """
    scorers = read_table(spark, data_dir, DIM_SCORERS)
    standings = read_table(spark, data_dir, STANDINGS_SNAPSHOT)
    return compute_team_goal_shares(scorers, standings)


def player_careers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the all-time scorer ranking across seasons and competitions.

    One row per player. A campaign is one season of one competition; only the player's latest row in each is counted.
    """
    return compute_career_totals(read_table(spark, data_dir, DIM_SCORERS))
