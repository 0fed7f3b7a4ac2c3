"""Build and publish all dashboard pages for the selected leagues."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from touchline.feeds import DEFAULT_COMPETITIONS
from touchline.operators.keyed import union_with_label
from touchline.operators.results import SEASON_KEY
from touchline.plans.dashboard.fixtures import wide_matches
from touchline.plans.dashboard.scoring import (
    goals_by_matchday,
    running_totals,
    scoring_by_league,
)
from touchline.plans.dashboard.selection import (
    Competitions,
    filter_competitions,
    resolve_competition_ids,
)
from touchline.plans.dashboard.standings import best_scorers, league_tables, live_tables
from touchline.plans.dashboard.teams import latest_results, pair_records, venue_records
from touchline.session import run_concurrently
from touchline.sources.publishing import PublishTransaction
from touchline.sources.warehouse import (
    ParquetWarehouse,
    Warehouse,
    get_output_warehouse,
)
from touchline.tables import (
    DIM_DATES,
    DIM_SCORERS,
    DIM_TEAMS,
    FACT_MATCHES,
    STANDINGS_SNAPSHOT,
    STAR_SCHEMA,
    Table,
)


@dataclass(frozen=True)
class Page:
    """A dashboard page definition: its `build` function, three overview columns (`shown`) and source `tables`."""

    build: Callable[..., DataFrame]
    shown: tuple[str, str, str]
    tables: tuple[Table, ...] = (FACT_MATCHES,)


PAGES = {
    "latest_standings": Page(
        live_tables, ("id", "team_id", "points"), (STANDINGS_SNAPSHOT,)
    ),
    "top_scorers": Page(best_scorers, ("place", "player_id", "goals"), (DIM_SCORERS,)),
    "home_away_performance": Page(
        venue_records, ("team_id", "home_points", "away_points")
    ),
    "head_to_head": Page(pair_records, ("team_a_id", "team_b_id", "meetings")),
    "recent_form": Page(latest_results, ("team_id", "matches", "points")),
    "scoring_trend": Page(goals_by_matchday, ("matchday", "matches", "goals")),
    "cumulative_goals": Page(
        running_totals, ("team_id", "match_id", "total_goals_for")
    ),
    "derive_standings": Page(league_tables, ("team_id", "position", "points")),
    "league_summary": Page(scoring_by_league, ("matches", "teams", "goals")),
    "match_star_join": Page(
        wide_matches,
        ("match_id", "date_id", "day_of_week"),
        (FACT_MATCHES, DIM_TEAMS, DIM_DATES),
    ),
}


def publish_pages(
    source: Warehouse, root: str, competition_ids: Sequence[int] | None
) -> PublishTransaction:
    """Publish each page to `<root>/<name>.parquet`. Existing pages are preserved if a source table is missing."""

    def read_filtered(table: Table) -> DataFrame:
        df = source.read(table, must_exist=True)
        return (
            filter_competitions(df, competition_ids)
            if "competition_id" in table.columns
            else df
        )

    def write_page(name: str) -> None:
        transaction.write(
            name,
            PAGES[name].build(*(source_dfs[table] for table in PAGES[name].tables)),
        )

    source_dfs = {table: read_filtered(table) for table in STAR_SCHEMA}
    with PublishTransaction(source.spark, root) as transaction:
        run_concurrently(source.spark, write_page, PAGES)
    return transaction


def _build_overview(df: DataFrame, page: Page) -> DataFrame:
    columns = (
        col(name) if name in df.columns else lit(None)
        for name in (*SEASON_KEY, *page.shown)
    )
    return df.select([column.cast("bigint") for column in columns]).toDF(
        *SEASON_KEY, "value_1", "value_2", "value_3"
    )


def dashboard_league_pages(
    spark: SparkSession,
    data_dir: str,
    competitions: Competitions = DEFAULT_COMPETITIONS,
    target: str | None = None,
) -> DataFrame:
    """Publish all pages for the selected leagues, overwriting any previously published selection.

    Head-to-head records and grand totals cover only the selected leagues. The result has one row for each row of each
    published page, with its competition, season and the three overview columns configured in `PAGES`.
    """
    root = get_output_warehouse(spark, target).root
    ids = resolve_competition_ids(spark, data_dir, competitions)
    transaction = publish_pages(ParquetWarehouse(spark, data_dir), root, ids)
    return union_with_label(
        "page",
        {
            name: _build_overview(transaction.read(name), page)
            for name, page in PAGES.items()
        },
    )
