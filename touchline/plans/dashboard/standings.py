"""Standings and top scorers from the latest provider snapshots, and standings derived from match results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from touchline.functions.text import empty_if_null
from touchline.operators.keyed import top_per_key
from touchline.operators.ordered import OrderedGroups
from touchline.operators.results import (
    SEASON_KEY,
    TEAM_SEASON_KEY,
    team_record_aggregates,
    results_by_team,
    with_position,
)
from touchline.operators.snapshots import (
    goals_per_match,
    get_load_members,
    get_latest_loads,
    filter_to_loads,
    scorer_order,
)
from touchline.plans.dashboard.selection import Competitions, read_selected
from touchline.sources.scratch import materialize
from touchline.tables import DIM_SCORERS, FACT_MATCHES, STANDINGS_SNAPSHOT

_STANDINGS_COLUMNS = (
    "played",
    "won",
    "draw",
    "lost",
    "goals_for",
    "goals_against",
    "goal_difference",
    "points",
)


def live_tables(standings: DataFrame) -> DataFrame:
    """Return the latest snapshot per competition and standing type, unchanged. A null type forms its own group."""
    standing_type = col("standing_type")
    with_type_keys = standings.withColumns(
        {"is_typed": standing_type.isNotNull(), "type": empty_if_null(standing_type)}
    )
    latest_loads = get_latest_loads(
        with_type_keys, ["competition_id", "is_typed", "type"]
    )
    return filter_to_loads(with_type_keys, latest_loads).select(*standings.columns)


def best_scorers(scorers: DataFrame, count: int = 10) -> DataFrame:
    """Return the top `count` players in each competition's latest snapshot, ranked by goals and then assists."""
    latest_scorers = get_load_members(
        scorers, get_latest_loads(scorers, ["competition_id"]), "player_id"
    )
    return top_per_key(
        latest_scorers, ["competition_id"], scorer_order(), count
    ).select(
        "competition_id",
        "place",
        "season_id",
        "player_id",
        "player_name",
        "team_id",
        "team_name",
        "goals",
        "assists",
        "penalties",
        "played_matches",
        goals_per_match().alias("goals_per_match"),
    )


def league_tables(matches: DataFrame) -> DataFrame:
    """Compute standings per competition and season from played matches across all stages."""
    team_totals = materialize(
        results_by_team(matches, *SEASON_KEY)
        .groupBy(*TEAM_SEASON_KEY)
        .agg(*team_record_aggregates(*_STANDINGS_COLUMNS))
    )
    return with_position(
        team_totals, OrderedGroups(SEASON_KEY, sized_by=team_totals)
    ).select(*TEAM_SEASON_KEY, "position", *_STANDINGS_COLUMNS)


def latest_standings(
    spark: SparkSession, data_dir: str, competitions: Competitions = None
) -> DataFrame:
    """Return the current standings for each competition.

    Rows come from the latest overall, home and away snapshots, as reported by the provider. A team missing from a
    snapshot is not carried forward from an older one.
    """
    return live_tables(read_selected(spark, data_dir, STANDINGS_SNAPSHOT, competitions))


def top_scorers(
    spark: SparkSession, data_dir: str, competitions: Competitions = None
) -> DataFrame:
    """Return the top ten scorers per competition, with goals, assists and penalties.

    Only each competition's latest snapshot is used. Ties on goals are broken by assists and then by lowest player id,
    so ranks are unique.
    """
    return best_scorers(
        read_selected(spark, data_dir, DIM_SCORERS, competitions), count=10
    )


def derive_standings(
    spark: SparkSession, data_dir: str, competitions: Competitions = None
) -> DataFrame:
    """Compute each season's standings from its match results.

    Teams are ranked by points, goal difference, goals scored and then id. This also covers seasons with no snapshot,
    but does not account for point deductions.
    """
    return league_tables(read_selected(spark, data_dir, FACT_MATCHES, competitions))
