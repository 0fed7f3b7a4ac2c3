"""Data quality checks on stored matches: inconsistent values, missing results and duplicate fixtures."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    desc,
    explode,
    least,
    lit,
    struct,
    unix_micros,
    when,
)

from touchline.functions.dates import MICROS_PER_HOUR, MICROS_PER_SECOND, floor_div
from touchline.operators.keyed import (
    find_duplicate_candidates,
    skew_join,
    filter_not_null,
)
from touchline.operators.ordered import OrderedGroups, running_min
from touchline.operators.results import SEASON_KEY, implied_winner
from touchline.sources.scratch import materialize
from touchline.sources.warehouse import read_table
from touchline.tables import FACT_MATCHES

# Match statuses used by the feed. An open match is upcoming or in progress.
OPEN_STATUSES = ("SCHEDULED", "TIMED", "IN_PLAY", "PAUSED")
KNOWN_STATUSES = (
    *OPEN_STATUSES,
    "FINISHED",
    "POSTPONED",
    "SUSPENDED",
    "CANCELLED",
    "AWARDED",
)

_FIXTURE_KEY = (*SEASON_KEY, "home_team_id", "away_team_id")


def find_match_violations(matches: DataFrame) -> DataFrame:
    """Validate status, teams, scores and winner, returning one row per match and violated rule."""
    status = col("status")
    home = col("home_score_fulltime")
    away = col("away_score_fulltime")
    is_finished = status == "FINISHED"
    decided_in_play = implied_winner().isNotNull() & ~col("duration").eqNullSafe(
        "PENALTY_SHOOTOUT"
    )
    rules = {
        "unknown_status": status.isNull() | ~status.isin(*KNOWN_STATUSES),
        "same_team": col("home_team_id") == col("away_team_id"),
        "halftime_above_fulltime": (col("home_score_halftime") > home)
        | (col("away_score_halftime") > away),
        "missing_team": is_finished
        & (col("home_team_id").isNull() | col("away_team_id").isNull()),
        "missing_score": is_finished & (home.isNull() | away.isNull()),
        "wrong_winner": is_finished
        & decided_in_play
        & ~col("winner").eqNullSafe(implied_winner()),
    }
    violations = array(*(when(failed, rule) for rule, failed in rules.items()))
    return filter_not_null(
        matches.select("match_id", explode(violations).alias("rule"), "competition_id"),
        "rule",
    )


def find_seasons_to_refetch(matches: DataFrame, grace_hours: int = 24) -> DataFrame:
    """Find seasons with open matches whose kick-off was more than `grace_hours` before the latest load."""
    latest_load = matches.select(F.max(unix_micros("loaded_at"))).scalar()
    is_overdue = (
        unix_micros("match_timestamp") < latest_load - grace_hours * MICROS_PER_HOUR
    )
    stale_kickoff = when(
        col("status").isin(*OPEN_STATUSES) & is_overdue, col("match_timestamp")
    )
    return (
        matches.select(*SEASON_KEY, stale_kickoff.alias("stale_kickoff"))
        .groupBy(*SEASON_KEY)
        .agg(
            count("*").alias("matches"),
            count("stale_kickoff").alias("stale_matches"),
            F.min("stale_kickoff").alias("oldest_kickoff"),
            F.max("stale_kickoff").alias("newest_kickoff"),
        )
        .where(col("stale_matches") > 0)
    )


def find_duplicate_matches(matches: DataFrame, within_hours: int = 72) -> DataFrame:
    """Map each duplicate match to the lowest match id with the same fixture key and a kick-off within `within_hours`.

    Avoids pairwise comparison, so a million duplicates of one fixture cost no more than a million distinct fixtures.
    """
    candidates = find_duplicate_candidates(
        filter_not_null(matches, *_FIXTURE_KEY, "match_timestamp"), _FIXTURE_KEY
    )
    match_times = materialize(
        candidates.select(
            *_FIXTURE_KEY, "match_id", unix_micros("match_timestamp").alias("at")
        )
    )
    kickoffs = match_times.groupBy(*_FIXTURE_KEY, "at").agg(
        F.min("match_id").alias("least_id"), F.max("match_id").alias("last_id")
    )
    originals = _with_min_id_in_range(
        kickoffs,
        OrderedGroups(_FIXTURE_KEY, sized_by=match_times),
        within_hours * MICROS_PER_HOUR,
    )
    duplicates = originals.where(col("original.least_id") < col("last_id")).select(
        *_FIXTURE_KEY, "at", "original"
    )
    return (
        skew_join(match_times, duplicates, [*_FIXTURE_KEY, "at"])
        .where(col("original.least_id") < col("match_id"))
        .select(
            "match_id",
            col("original.least_id").alias("original_id"),
            "competition_id",
            floor_div(F.abs(col("at") - col("original.at")), MICROS_PER_SECOND).alias(
                "seconds_apart"
            ),
        )
    )


def _with_min_id_in_range(
    kickoffs: DataFrame, fixture_groups: OrderedGroups, range_micros: int
) -> DataFrame:
    """Add `original`: the lowest match id and its time among the fixture's kick-offs within `range_micros`.

    A sliding window would take quadratic time on a skewed fixture key. Instead, time is split into buckets of width
    `range_micros`, and each kick-off is also copied one bucket earlier. A running minimum that resets per bucket
    then covers the bucket so far plus the in-range part of the next bucket. A second pass does the same in reverse.
    """
    df = kickoffs.withColumn("original", struct("least_id", "at"))
    for scan_time in (col("at"), -1 - col("at")):
        replicated = df.withColumn("moved", explode(lit([1, 0])))
        sort_key = scan_time - col("moved").cast("bigint") * range_micros
        candidate = struct(
            -floor_div(sort_key, range_micros),
            struct("least_id", "at").alias("kickoff"),
        )
        scanned = fixture_groups.scan(
            replicated, [sort_key, desc("moved")], least=running_min(candidate)
        )
        df = scanned.where(col("moved") == 0).select(
            *kickoffs.columns, least("original", "least.kickoff").alias("original")
        )
    return df


def match_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored matches with inconsistent status, teams, scores or winner.

    Returns one row per match and violated rule. A penalty shoot-out may have a winner despite a tied score.
    """
    return find_match_violations(read_table(spark, data_dir, FACT_MATCHES))


def stale_fixtures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find seasons to refetch because insert-only loading left past matches stored as unplayed.

    A match is stale if it is still open more than a day after kick-off. Staleness is measured against the latest
    load rather than wall-clock time, so the result depends only on the data. Run `season_backfill` to fix it.
    """
    return find_seasons_to_refetch(read_table(spark, data_dir, FACT_MATCHES))


def duplicate_fixtures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find fixtures stored under multiple match ids, which key-based deduplication cannot detect.

    Two matches are the same fixture if they have the same season, home team and away team, and kick off within 72
    hours. Returns one row per duplicate, with the lowest matching id as the original.
    """
    return find_duplicate_matches(read_table(spark, data_dir, FACT_MATCHES))
