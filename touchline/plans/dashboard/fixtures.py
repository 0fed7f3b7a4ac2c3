"""Dashboard match queries: filter by league, or denormalize against the team and date dimensions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, array_compact, col, explode, when

from touchline.feeds import DEFAULT_COMPETITIONS, STANDINGS
from touchline.operators.star import join_date_attributes, join_team_attributes
from touchline.plans.dashboard.selection import (
    Competitions,
    get_competition_ids_by_code,
    read_selected,
)
from touchline.sources.warehouse import read_table
from touchline.tables import DIM_DATES, DIM_TEAMS, FACT_MATCHES

_SCORE_COLUMNS = ("home_score_fulltime", "away_score_fulltime")


def filter_league_fixtures(
    matches: DataFrame, ids_by_code: dict[str, int]
) -> DataFrame:
    """Filter matches to the competitions in `ids_by_code`, using literal ids to allow predicate pushdown."""
    id_col = col("competition_id")
    codes = array(
        *(when(id_col == id_, code) for code, id_ in ids_by_code.items())
    ).cast("array<string>")
    return matches.where(id_col.isin(*ids_by_code.values())).select(
        explode(array_compact(codes)).alias("competition_code"),
        "match_id",
        "competition_id",
        "season_id",
        "matchday",
        "match_timestamp",
        "status",
        "home_team_name",
        "away_team_name",
        *_SCORE_COLUMNS,
    )


def wide_matches(matches: DataFrame, teams: DataFrame, dates: DataFrame) -> DataFrame:
    """Left join team and date attributes, returning exactly one row per match with nulls for unmatched keys."""
    home_columns = {
        "home_name": "team_name",
        "home_country": "country",
        "home_stadium": "stadium",
    }
    away_columns = {"away_name": "team_name", "away_country": "country"}
    date_columns = ("date_id", "year", "month", "day_of_week")
    joined = join_team_attributes(matches, teams, "home_team_id", **home_columns)
    joined = join_team_attributes(joined, teams, "away_team_id", **away_columns)
    joined = join_date_attributes(joined, dates, *date_columns)
    return joined.select(
        "match_id",
        "competition_id",
        "status",
        *_SCORE_COLUMNS,
        *home_columns,
        *away_columns,
        *date_columns,
    )


def league_filter(
    spark: SparkSession,
    data_dir: str,
    competitions: Sequence[str] = DEFAULT_COMPETITIONS,
) -> DataFrame:
    """Return the results and fixtures for the selected competition codes.

    The result has one row per code and stored match, across all seasons and statuses. A code that cannot be resolved
    from the standings responses matches no rows.
    """
    ids_by_code = get_competition_ids_by_code(
        read_table(spark, data_dir, STANDINGS.raw), competitions
    )
    return filter_league_fixtures(
        read_table(spark, data_dir, FACT_MATCHES), ids_by_code
    )


def match_star_join(
    spark: SparkSession, data_dir: str, competitions: Competitions = None
) -> DataFrame:
    """Return a denormalized table of matches with home team, away team and date attributes.

    Team names come from dim_teams rather than the fact table. A match whose team or date is missing from a dimension
    is retained with null attributes.
    """
    dimensions = (
        read_table(spark, data_dir, table) for table in (DIM_TEAMS, DIM_DATES)
    )
    return wide_matches(
        read_selected(spark, data_dir, FACT_MATCHES, competitions), *dimensions
    )
