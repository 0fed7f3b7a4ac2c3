"""League standings over the course of a season and under alternative tiebreak rules."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    array_size,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    isnotnull,
    lag,
    lead,
    least,
    sort_array,
    struct,
    when,
)

from touchline.operators.keyed import skew_join, filter_not_null
from touchline.operators.ordered import OrderedGroups, last_non_null
from touchline.operators.results import (
    SEASON_KEY,
    RANKING_CRITERIA,
    TEAM_SEASON_KEY,
    played_matches,
    team_record_aggregates,
    results_by_team,
    explode_team_sides,
    with_position,
)
from touchline.operators.snapshots import daily_series, filter_overall_standings
from touchline.sources.scratch import materialize
from touchline.sources.warehouse import read_table
from touchline.tables import FACT_MATCHES, STANDINGS_SNAPSHOT


def with_positions_at_kickoff(matches: DataFrame, standings: DataFrame) -> DataFrame:
    """Return both teams' position and points per match, from the latest standings loaded strictly before kick-off.

    This as-of join unions a team's snapshots and matches into one timeline and forward-fills the latest snapshot.
    A regular join would pair every match with every snapshot.
    """
    state = struct("position", "points", col("loaded_at").alias("as_of"))
    snapshots = filter_not_null(
        filter_overall_standings(standings), *TEAM_SEASON_KEY
    ).select(*TEAM_SEASON_KEY, col("loaded_at").alias("at"), "id", state.alias("state"))
    team_matches = explode_team_sides(matches).select(
        *TEAM_SEASON_KEY, col("match_timestamp").alias("at"), "match_id", "at_home"
    )
    # Rows with a null team, season or kick-off time cannot match a snapshot, so they bypass the sort.
    has_join_keys = least(*map(isnotnull, (*TEAM_SEASON_KEY, "at")))
    timeline = snapshots.unionByName(
        team_matches.where(has_join_keys), allowMissingColumns=True
    )
    # Nulls sort first, so a match (null `id`) precedes snapshots with the same timestamp.
    sort_keys = ["at", "id", "match_id", "at_home"]
    filled = OrderedGroups(TEAM_SEASON_KEY, sized_by=timeline).scan(
        timeline, sort_keys, known=last_non_null("state")
    )

    venue_conditions = {"home": col("at_home"), "away": ~col("at_home")}
    pivot_columns = [
        F.max(when(is_venue, col("known")[field])).alias(f"{venue}_{field}")
        for venue, is_venue in venue_conditions.items()
        for field in ("position", "points", "as_of")
    ]
    all_team_matches = filter_not_null(filled, "match_id").unionByName(
        team_matches.where(~has_join_keys), allowMissingColumns=True
    )
    return all_team_matches.groupBy("match_id").agg(*pivot_columns)


def compute_daily_movement(standings: DataFrame) -> DataFrame:
    """Return each team's position and points per snapshot date, with the change since the previous snapshot date."""
    valid_standings = filter_not_null(
        filter_overall_standings(standings), *SEASON_KEY
    ).where(col("position") >= 1)
    return daily_series(valid_standings, TEAM_SEASON_KEY, "position", "points").select(
        *TEAM_SEASON_KEY,
        "snapshot_date",
        "position",
        "points",
        col("before.snapshot_date").alias("previous_date"),
        (col("before.position").cast("bigint") - col("position")).alias(
            "places_gained"
        ),
        (col("points").cast("bigint") - col("before.points")).alias("points_gained"),
    )


def build_matchday_standings(matches: DataFrame) -> DataFrame:
    """Build the full standings after each matchday of a season, including teams that did not play on that matchday.

    Running totals are computed over the matchdays on which a team played, then forward-filled until its next one.
    Matchdays before a team's first match are filled with zeros.
    """
    metrics = ("played", *RANKING_CRITERIA)
    matchday = col("matchday")
    results = results_by_team(matches, *SEASON_KEY, "matchday")
    team_window = Window.partitionBy(*TEAM_SEASON_KEY).orderBy(matchday)
    cumulative_window = team_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    running_totals = (
        results.groupBy(*TEAM_SEASON_KEY, matchday)
        .agg(*team_record_aggregates(*metrics))
        .select(
            *TEAM_SEASON_KEY,
            matchday.alias("since"),
            lag(matchday).over(team_window).isNull().alias("is_first"),
            lead(matchday).over(team_window).alias("until"),
            *(F.sum(name).over(cumulative_window).alias(name) for name in metrics),
        )
    )
    # The collected array has one element per matchday, regardless of the number of teams and matches.
    season_matchdays = materialize(
        played_matches(matches, *SEASON_KEY, "matchday")
        .groupBy(*SEASON_KEY)
        .agg(sort_array(collect_set(matchday)).alias("matchdays"))
    )
    start = when(col("is_first"), 1).otherwise(
        array_position("matchdays", col("since"))
    )
    end = coalesce(
        array_position("matchdays", col("until")), array_size("matchdays") + 1
    )
    filled_metrics = (
        when(matchday >= col("since"), col(name)).otherwise(0).alias(name)
        for name in metrics
    )
    standings = (
        skew_join(running_totals, season_matchdays, SEASON_KEY)
        .withColumn(
            "matchday",
            explode(F.slice("matchdays", start.cast("int"), (end - start).cast("int"))),
        )
        .select(*TEAM_SEASON_KEY, matchday, *filled_metrics)
    )
    matchday_groups = OrderedGroups(
        SEASON_KEY, sized_by=results.select(*TEAM_SEASON_KEY).distinct()
    ).subdivided("matchday")
    return with_position(standings, matchday_groups).select(
        *SEASON_KEY, "matchday", "team_id", "position", *metrics
    )


def build_head_to_head_standings(matches: DataFrame) -> DataFrame:
    """Build standings with head-to-head results as the first tiebreaker on points, applied once (not recursively)."""
    results = results_by_team(matches, *SEASON_KEY)
    team_totals = materialize(
        results.groupBy(*TEAM_SEASON_KEY).agg(
            *team_record_aggregates(*RANKING_CRITERIA)
        )
    )

    for side in ("team", "opponent"):
        season_points = team_totals.select(
            *SEASON_KEY,
            col("team_id").alias(f"{side}_id"),
            col("points").alias(f"{side}_total"),
        )
        results = skew_join(results, season_points, [*SEASON_KEY, f"{side}_id"])
    head_to_head = (
        results.where(col("team_total") == col("opponent_total"))
        .groupBy(*TEAM_SEASON_KEY)
        .agg(*team_record_aggregates("points", "goal_difference", prefix="mutual_"))
    )
    tie_counts = team_totals.groupBy(*SEASON_KEY, "points").agg(
        count("*").alias("level_teams")
    )
    standings = skew_join(
        team_totals.join(head_to_head, list(TEAM_SEASON_KEY), "left").fillna(0),
        tie_counts,
        [*SEASON_KEY, "points"],
    )

    criteria = (
        "points",
        "mutual_points",
        "mutual_goal_difference",
        "goal_difference",
        "goals_for",
    )
    return with_position(
        standings, OrderedGroups(SEASON_KEY, sized_by=team_totals), criteria
    ).select(
        *TEAM_SEASON_KEY,
        "position",
        *RANKING_CRITERIA,
        "level_teams",
        "mutual_points",
        "mutual_goal_difference",
    )


def standings_before_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report both teams' last known league position and points before each match.

    Exactly one row per stored match. Data loaded at or after kick-off is excluded, so the columns can be used as
    training features without leakage. The `_as_of` columns hold each snapshot's load time.
    """
    matches = read_table(spark, data_dir, FACT_MATCHES)
    standings = read_table(spark, data_dir, STANDINGS_SNAPSHOT)
    return with_positions_at_kickoff(matches, standings)


def position_movement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each team's change in position between consecutive daily standings.

    One row per team, season and UTC date with overall standings, from that date's latest snapshot. Moving up gives a
    positive `places_gained`.
    """
    return compute_daily_movement(read_table(spark, data_dir, STANDINGS_SNAPSHOT))


def table_by_matchday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the league standings after every matchday, for a season progress chart.

    One row per season, matchday and team. A postponed match counts toward its original matchday, regardless of when
    it was played.
    """
    return build_matchday_standings(read_table(spark, data_dir, FACT_MATCHES))


def standings_head_to_head_tiebreak(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report league standings for competitions that use a head-to-head tiebreaker.

    Teams tied on points are ranked by head-to-head points and goal difference, then by the usual criteria. The
    `mutual_` columns hold the head-to-head values.
    """
    return build_head_to_head_standings(read_table(spark, data_dir, FACT_MATCHES))
