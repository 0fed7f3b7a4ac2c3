"""Publish the extracts that the dashboard imports."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc

from touchline.operators.keyed import first_per_key, filter_not_null
from touchline.operators.results import SEASON_KEY, TEAM_SEASON_KEY
from touchline.operators.snapshots import (
    get_latest_rows,
    get_latest_loads,
    filter_overall_standings,
    filter_to_loads,
)
from touchline.operators.star import join_team_attributes
from touchline.plans.dashboard.selection import (
    Competitions,
    filter_competitions,
    resolve_competition_ids,
)
from touchline.plans.dashboard.standings import best_scorers, live_tables
from touchline.plans.dashboard.teams import latest_results, pair_records, venue_records
from touchline.session import run_concurrently
from touchline.sources.publishing import PublishTransaction
from touchline.sources.warehouse import (
    ParquetWarehouse,
    Warehouse,
    get_output_warehouse,
)
from touchline.tables import DIM_SCORERS, DIM_TEAMS, FACT_MATCHES, STANDINGS_SNAPSHOT

# Key columns by extract name. Each extract is sorted by its key so that competition filters can skip most files.
EXTRACT_KEYS = {
    "live_standings": ("competition_id", "id"),
    "top_scorers": ("competition_id", "place"),
    "home_and_away": TEAM_SEASON_KEY,
    "head_to_head": ("competition_id", "team_a_id", "team_b_id"),
    "recent_form": TEAM_SEASON_KEY,
    "team_cards": ("competition_id", "team_id"),
}


def team_cards(
    live_standings: DataFrame,
    home_and_away: DataFrame,
    scorers: DataFrame,
    teams: DataFrame,
) -> DataFrame:
    """Build one summary row per team in the current standings: position, form, home and away points, and top scorer."""
    join_keys = ["competition_id", "team_id"]
    latest_scorers = filter_not_null(
        filter_to_loads(scorers, get_latest_loads(scorers, ["competition_id"])),
        "team_id",
        "goals",
    )
    top_scorer = first_per_key(
        latest_scorers, join_keys, [desc("goals"), "player_id"]
    ).select(
        *join_keys,
        col("player_id").alias("top_scorer_id"),
        col("goals").alias("top_scorer_goals"),
    )
    cards = (
        get_latest_rows(filter_overall_standings(live_standings), join_keys)
        .join(top_scorer, join_keys, "left")
        .join(home_and_away, [*SEASON_KEY, "team_id"], "left")
        .fillna(0, ["home_points", "away_points"])
    )
    return join_team_attributes(
        cards, teams, "team_id", short_name="short_name"
    ).select(
        *join_keys,
        "season_id",
        "short_name",
        "position",
        "points",
        "form",
        "home_points",
        "away_points",
        "top_scorer_id",
        "top_scorer_goals",
    )


def refresh_extracts(
    source: Warehouse, root: str, competition_ids: Sequence[int] | None = None
) -> PublishTransaction:
    """Publish each extract to `<root>/<name>.parquet`. Existing extracts are preserved if a source table is missing."""
    teams = source.read(DIM_TEAMS, must_exist=True)
    matches, standings, scorers = (
        filter_competitions(source.read(table, must_exist=True), competition_ids)
        for table in (FACT_MATCHES, STANDINGS_SNAPSHOT, DIM_SCORERS)
    )
    builders = {
        "live_standings": lambda: live_tables(standings),
        "top_scorers": lambda: best_scorers(scorers),
        "home_and_away": lambda: venue_records(matches),
        "head_to_head": lambda: pair_records(matches, per=["competition_id"]),
        "recent_form": lambda: latest_results(matches),
    }

    def write_extract(name: str, df: DataFrame) -> None:
        transaction.write(name, df.orderBy(*EXTRACT_KEYS[name]))

    with PublishTransaction(source.spark, root) as transaction:
        run_concurrently(
            source.spark, lambda name: write_extract(name, builders[name]()), builders
        )
        write_extract(
            "team_cards",
            team_cards(
                transaction.read("live_standings"),
                transaction.read("home_and_away"),
                scorers,
                teams,
            ),
        )
    return transaction


def read_extract(
    spark: SparkSession,
    root: str,
    name: str,
    competition_ids: Sequence[int] | None = None,
) -> DataFrame:
    """Read a published extract, optionally filtered to `competition_ids`."""
    return filter_competitions(
        spark.read.parquet(f"{root}/{name}.parquet"), competition_ids
    )


def dashboard_refresh(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    competitions: Competitions = None,
) -> DataFrame:
    """Publish the dashboard extracts and return the team cards.

    `EXTRACT_KEYS` lists one extract per page; use `read_extract` to read one filtered by competition. Each card
    summarizes a team in the current standings: its position, form, home and away points, and top listed scorer.
    """
    root = get_output_warehouse(spark, target).root
    ids = resolve_competition_ids(spark, data_dir, competitions)
    return refresh_extracts(ParquetWarehouse(spark, data_dir), root, ids).read(
        "team_cards"
    )
