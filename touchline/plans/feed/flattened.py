"""Flatten feeds into typed rows without cleansing: invalid responses, duplicate ids and oversized strings are kept."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from touchline.feeds import MATCHES, SCORERS, STANDINGS, TEAMS, Feed
from touchline.operators.flatten import (
    explode_all_entries,
    deduplicate_responses,
    entry_order_columns,
    spread,
)
from touchline.operators.incremental import build_date_rows
from touchline.sources.warehouse import read_table


def flatten_responses(responses: DataFrame, feed: Feed) -> DataFrame:
    """Explode deduplicated responses into one row per entry, with its competition code, index and warehouse columns."""
    target_columns = [name for name in feed.table.columns if name != "id"]
    return explode_all_entries(deduplicate_responses(responses), feed).select(
        "competition_code", *entry_order_columns(feed), *target_columns
    )


def build_competition_calendars(responses: DataFrame) -> DataFrame:
    """Return the distinct (match date, matchday) pairs per competition, with calendar attributes."""
    entries = explode_all_entries(
        spread(responses), MATCHES.only("utc_date", "matchday")
    )
    return build_date_rows(
        entries.select("competition_code", "match_date", "matchday").distinct(),
        "competition_code",
    )


def flatten_teams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten team responses into dim_teams rows.

    The result has one row per array entry, keyed by `competition_code`, `loaded_at` and `entry_no`. See `feeds.TEAMS`
    for the JSON paths and defaults.
    """
    return flatten_responses(read_table(spark, data_dir, TEAMS.raw), TEAMS)


def flatten_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten match responses into fact_matches rows, with scores, referees and calendar fields.

    The result has one row per array entry; see `feeds.MATCHES` for the JSON paths and defaults. `match_date` is the
    date part of the kick-off string, without time zone conversion, and `match_timestamp` is the parsed instant. Both
    are null if the string is not a valid ISO 8601 date.
    """
    return flatten_responses(read_table(spark, data_dir, MATCHES.raw), MATCHES)


def flatten_standings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten standings responses into one row per league table entry.

    `table_no` distinguishes the overall, home and away tables in a response, and `entry_no` the rows within a table.
    Each row includes the response's competition and season. Missing ids and numbers default to 0; see
    `feeds.STANDINGS`.
    """
    return flatten_responses(read_table(spark, data_dir, STANDINGS.raw), STANDINGS)


def flatten_scorers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten top-scorer responses into one row per listed player.

    Each row includes the response's competition and season. Missing totals stay null to distinguish them from 0; see
    `feeds.SCORERS`.
    """
    return flatten_responses(read_table(spark, data_dir, SCORERS.raw), SCORERS)


def date_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each competition's calendar of match dates and matchdays.

    A date with matches from two matchdays appears twice. `load_dim_dates` consolidates the dates of all competitions
    into the warehouse's date dimension.
    """
    return build_competition_calendars(read_table(spark, data_dir, MATCHES.raw))
