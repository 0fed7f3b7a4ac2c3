"""Data quality checks on snapshot tables: arithmetic consistency, reconciliation with matches, and missing days."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    date_add,
    date_sub,
    datediff,
    explode,
    greatest,
    inline,
    lag,
    least,
    lit,
    struct,
    when,
)

from touchline.functions.dates import to_utc_date
from touchline.operators.keyed import union_with_label, skew_join, filter_not_null
from touchline.operators.ordered import OrderedGroups, last_non_null
from touchline.operators.results import (
    POINTS_FOR_DRAW,
    POINTS_FOR_WIN,
    SEASON_KEY,
    TEAM_SEASON_KEY,
    played_matches,
    team_record_aggregates,
    explode_team_results,
)
from touchline.operators.snapshots import (
    get_load_members,
    get_latest_loads,
    filter_overall_standings,
)
from touchline.sources.warehouse import read_table
from touchline.tables import (
    DIM_SCORERS,
    FACT_MATCHES,
    SNAPSHOT_TABLES,
    STANDINGS_SNAPSHOT,
)

# Maps each reconciled team metric to its standings column.
_RECONCILED_COLUMNS = {
    "played": "played_games",
    "goal_difference": "goal_difference",
    "points": "points",
}


def find_standings_violations(standings: DataFrame) -> DataFrame:
    """Return one row per standings row and column where the stated and expected values differ or either is null."""
    won = col("won").cast("bigint")
    goals_for = col("goals_for").cast("bigint")
    formulas = {
        "played_games": won + col("draw") + col("lost"),
        "goal_difference": goals_for - col("goals_against"),
        "points": POINTS_FOR_WIN * won + POINTS_FOR_DRAW * col("draw"),
    }
    checks = [
        struct(
            lit(rule).alias("rule"),
            col(rule).cast("bigint").alias("stated"),
            expected.alias("expected"),
        )
        for rule, expected in formulas.items()
    ]
    return (
        standings.select("*", inline(array(checks)))
        .where(coalesce(col("stated") != col("expected"), lit(True)))
        .select("id", "rule", "competition_id", "team_id", "stated", "expected")
    )


def find_scorer_violations(scorers: DataFrame) -> DataFrame:
    """Return one row per scorer record and violated rule, including checks against the player's season history.

    Each total is compared with its previous non-null value. Records with a null competition or season only get
    row-level checks.
    """
    totals = ("goals", "assists", "penalties", "played_matches")
    fallback_key = when(
        col("competition_id").isNull() | col("season_id").isNull(), col("id")
    )
    records = scorers.select(
        *SEASON_KEY,
        "player_id",
        fallback_key.alias("apart"),
        "id",
        "loaded_at",
        *totals,
    )
    previous_values = {
        f"earlier_{name}": last_non_null(name, before=True)
        for name in ("loaded_at", *totals)
    }
    player_groups = OrderedGroups([*SEASON_KEY, "player_id", "apart"], sized_by=records)
    history = player_groups.scan(records, ["loaded_at", "id"], **previous_values)
    goals = col("goals")
    matches = col("played_matches")
    is_later_load = col("loaded_at") > col("earlier_loaded_at")
    rules = {
        "missing_goals": goals.isNull(),
        "negative_total": least(*totals) < 0,
        "penalties_above_goals": col("penalties") > goals,
        "goals_without_matches": (goals > 0) & (matches == 0),
        "listed_twice": ~is_later_load,
        "total_fell": is_later_load
        & greatest(*(col(name) < col(f"earlier_{name}") for name in totals)),
    }
    violations = array(*(when(failed, rule) for rule, failed in rules.items()))
    return filter_not_null(
        history.select(
            "id", explode(violations).alias("rule"), *SEASON_KEY, "player_id"
        ),
        "rule",
    )


def find_standings_mismatches(standings: DataFrame, matches: DataFrame) -> DataFrame:
    """Find teams whose latest standings for a season differ from the results of matches played before that load."""
    overall_standings = filter_overall_standings(standings)
    latest_loads = get_latest_loads(overall_standings, SEASON_KEY)
    stated_columns = (
        col(column).cast("bigint").alias(f"stated_{metric}")
        for metric, column in _RECONCILED_COLUMNS.items()
    )
    stated = get_load_members(overall_standings, latest_loads, "team_id").select(
        *TEAM_SEASON_KEY, "id", *stated_columns
    )
    matches_with_cutoff = skew_join(
        played_matches(matches).drop("loaded_at"), latest_loads, SEASON_KEY
    )
    derived = (
        explode_team_results(
            matches_with_cutoff.where(col("match_timestamp") < col("loaded_at"))
        )
        .groupBy(*TEAM_SEASON_KEY)
        .agg(*team_record_aggregates(*_RECONCILED_COLUMNS, prefix="derived_"))
    )

    # Array comparison is null-safe, so a stated null differs from any derived number.
    stated_metrics = array(*(f"stated_{metric}" for metric in _RECONCILED_COLUMNS))
    derived_metrics = array(*(f"derived_{metric}" for metric in _RECONCILED_COLUMNS))
    finding = (
        when(col("id").isNull(), "only_derived")
        .when(
            col("derived_played").isNotNull(),
            when(stated_metrics != derived_metrics, "differs"),
        )
        .when(~col("stated_played").eqNullSafe(0), "only_stated")
    )
    metric_columns = [
        f"{side}_{metric}"
        for metric in _RECONCILED_COLUMNS
        for side in ("stated", "derived")
    ]
    compared = stated.join(derived, list(TEAM_SEASON_KEY), "full").select(
        *TEAM_SEASON_KEY, finding.alias("finding"), *metric_columns
    )
    return filter_not_null(compared, "finding")


def find_snapshot_gaps(snapshots: Mapping[str, DataFrame]) -> DataFrame:
    """Find ranges of missing UTC days between a season's loads. Rows are deduplicated by day before windowing."""
    day = to_utc_date("loaded_at").alias("day")
    load_days = {
        name: filter_not_null(df, *SEASON_KEY).select(*SEASON_KEY, day)
        for name, df in snapshots.items()
    }
    previous_day = lag("day").over(
        Window.partitionBy("table_name", *SEASON_KEY).orderBy("day")
    )
    return (
        union_with_label("table_name", load_days)
        .distinct()
        .select(
            "table_name",
            *SEASON_KEY,
            date_add(previous_day, 1).alias("gap_start"),
            date_sub("day", 1).alias("gap_end"),
            (datediff("day", previous_day) - 1).alias("missing_days"),
        )
        .where(col("missing_days") > 0)
    )


def standings_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored standings rows with inconsistent games, goals or points.

    Returns one row per standings row and flagged column, with the stated and expected values. A points mismatch is
    not necessarily an error, since leagues can deduct points.
    """
    return find_standings_violations(read_table(spark, data_dir, STANDINGS_SNAPSHOT))


def scorer_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored scorer records that have invalid or decreasing totals, or are duplicated within a load.

    Returns one row per record and violated rule. Records with a null competition or season are excluded from
    cross-row checks. A decrease usually means that a goal was later credited to another player.
    """
    return find_scorer_violations(read_table(spark, data_dir, DIM_SCORERS))


def reconcile_standings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the provider's latest standings for each season with standings derived from stored matches.

    Only matches that kicked off before the standings were loaded count. Returns one row per team that is
    'only_stated', is 'only_derived', or 'differs' in games, goal difference or points. This surfaces missing and
    stale matches.
    """
    standings = read_table(spark, data_dir, STANDINGS_SNAPSHOT)
    matches = read_table(spark, data_dir, FACT_MATCHES)
    return find_standings_mismatches(standings, matches)


def snapshot_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in the daily standings and scorers snapshots.

    Returns one row per table, season and range of consecutive missing UTC days. The API only serves current data,
    so these gaps cannot be backfilled.
    """
    return find_snapshot_gaps(
        {table.name: read_table(spark, data_dir, table) for table in SNAPSHOT_TABLES}
    )
