"""Team performance metrics: match results, home and away records, head-to-head records and recent form."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_size,
    col,
    collect_list,
    desc,
    sort_array,
    split,
    struct,
    translate,
    try_divide,
    when,
)

from touchline.functions.text import occurrences
from touchline.operators.keyed import top_per_key
from touchline.operators.results import (
    POINTS_FOR_DRAW,
    POINTS_FOR_WIN,
    SEASON_KEY,
    TEAM_SEASON_KEY,
    team_record_aggregates,
    results_by_team,
)
from touchline.plans.dashboard.selection import Competitions, read_selected
from touchline.tables import FACT_MATCHES, STANDINGS_SNAPSHOT

_VENUE_RECORD_COLUMNS = (
    "played",
    "won",
    "draw",
    "lost",
    "goals_for",
    "goals_against",
    "points",
)
_HEAD_TO_HEAD_ALIASES = {
    "played": "meetings",
    "won": "a_wins",
    "draw": "draws",
    "lost": "b_wins",
    "goals_for": "a_goals",
    "goals_against": "b_goals",
}


def build_team_results(matches: DataFrame) -> DataFrame:
    """Unpivot each played match into two rows, one from each team's perspective."""
    return results_by_team(matches).select(
        "match_id",
        when(col("at_home"), "HOME").otherwise("AWAY").alias("venue"),
        "team_id",
        "opponent_id",
        *SEASON_KEY,
        "match_timestamp",
        "goals_for",
        "goals_against",
        "result",
        "points",
    )


def venue_records(matches: DataFrame) -> DataFrame:
    """Aggregate home and away records per team and season, with home advantage in points per match."""
    at_home = col("at_home")
    home_advantage = try_divide("home_points", "home_played") - try_divide(
        "away_points", "away_played"
    )
    return (
        results_by_team(matches, *SEASON_KEY)
        .groupBy(*TEAM_SEASON_KEY)
        .agg(
            *team_record_aggregates(
                *_VENUE_RECORD_COLUMNS, among=at_home, prefix="home_"
            ),
            *team_record_aggregates(
                *_VENUE_RECORD_COLUMNS, among=~at_home, prefix="away_"
            ),
        )
        .withColumn("home_advantage", home_advantage)
    )


def pair_records(matches: DataFrame, per: Sequence[str] = ()) -> DataFrame:
    """Aggregate head-to-head records by team pair and any grouping columns in `per`. Team A has the lower id."""
    return (
        results_by_team(matches)
        .where(col("team_id") < col("opponent_id"))
        .groupBy(
            *per,
            col("team_id").alias("team_a_id"),
            col("opponent_id").alias("team_b_id"),
        )
        .agg(
            *team_record_aggregates(*_HEAD_TO_HEAD_ALIASES),
            F.max("match_date").alias("last_match_date"),
        )
        .withColumnsRenamed(_HEAD_TO_HEAD_ALIASES)
    )


def filter_head_to_head(
    matches: DataFrame, team_id: int, opponent_id: int
) -> DataFrame:
    """Filter to home and away matches between two teams, using a predicate that can be pushed down to the scan."""
    return matches.where(
        col("home_team_id").isin(team_id, opponent_id)
        & col("away_team_id").isin(team_id, opponent_id)
    )


def latest_results(matches: DataFrame, count: int = 5) -> DataFrame:
    """Summarize the last `count` results per team and season as a form string (latest first), points and goals."""
    results = results_by_team(matches, *SEASON_KEY, "match_timestamp")
    recent_results = top_per_key(
        results, TEAM_SEASON_KEY, [desc("match_timestamp"), desc("match_id")], count
    )
    return recent_results.groupBy(*TEAM_SEASON_KEY).agg(
        F.max("place").alias("matches"),
        array_join(
            sort_array(collect_list(struct("place", "result")))["result"], ","
        ).alias("form"),
        *team_record_aggregates("points", "goals_for", "goals_against"),
        F.max("match_timestamp").alias("last_kickoff"),
    )


def parse_form(standings: DataFrame) -> DataFrame:
    """Parse provider form strings into W/D/L counts, ignoring case and spaces. Other tokens count as `unreadable`."""
    tokens = col("pieces")
    wins = col("wins")
    draws = col("draws")
    return (
        standings.where(col("form") != "")
        .withColumn("pieces", split(translate("form", "wdl ", "WDL"), ","))
        .withColumns(
            {
                "wins": occurrences(tokens, "W"),
                "draws": occurrences(tokens, "D"),
                "losses": occurrences(tokens, "L"),
            }
        )
        .select(
            "id",
            "competition_id",
            "team_id",
            "loaded_at",
            "wins",
            "draws",
            "losses",
            (array_size(tokens) - wins - draws - col("losses")).alias("unreadable"),
            (POINTS_FOR_WIN * wins + POINTS_FOR_DRAW * draws).alias("form_points"),
        )
    )


def team_results(
    spark: SparkSession, data_dir: str, competitions: Competitions = None
) -> DataFrame:
    """Return one row per played match and team, as the base table for performance analysis.

    Each match produces a 'HOME' and an 'AWAY' row, with the opponent, both scores, the result and the points.
    """
    return build_team_results(
        read_selected(spark, data_dir, FACT_MATCHES, competitions)
    )


def home_away_performance(
    spark: SparkSession, data_dir: str, competitions: Competitions = None
) -> DataFrame:
    """Return each team's home and away records per season.

    `home_advantage` is the difference in points per match, and is null until the team has played both home and away.
    """
    return venue_records(read_selected(spark, data_dir, FACT_MATCHES, competitions))


def head_to_head(
    spark: SparkSession,
    data_dir: str,
    pair: tuple[int, int] | None = None,
    competitions: Competitions = None,
) -> DataFrame:
    """Return the all-time head-to-head record for every pair of teams that have met, or for one `pair` of team ids.

    Records combine home and away matches across all selected competitions. Team A has the lower id, and a match
    decided by a penalty shoot-out counts as a draw.
    """
    matches = read_selected(spark, data_dir, FACT_MATCHES, competitions)
    return pair_records(filter_head_to_head(matches, *pair) if pair else matches)


def recent_form(
    spark: SparkSession, data_dir: str, competitions: Competitions = None
) -> DataFrame:
    """Return each team's last five results per season, with total points and goals.

    `form` is a string such as 'W,D,L,W,W', latest first. It is derived from the stored matches, whereas `form_points`
    parses the provider's form strings.
    """
    return latest_results(
        read_selected(spark, data_dir, FACT_MATCHES, competitions), count=5
    )


def form_points(
    spark: SparkSession, data_dir: str, competitions: Competitions = None
) -> DataFrame:
    """Return the wins, draws, losses and points in each provider form string, to track form over time.

    The result has one row per standings row with a non-empty form. `unreadable` counts tokens other than W, D and L.
    """
    return parse_form(read_selected(spark, data_dir, STANDINGS_SNAPSHOT, competitions))
