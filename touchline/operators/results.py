"""Played-match filters, per-team match results and league table aggregations."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, explode, lit, when

from touchline.operators.keyed import filter_not_null
from touchline.operators.ordered import OrderedGroups, row_number

SEASON_KEY = ("competition_id", "season_id")
TEAM_SEASON_KEY = (*SEASON_KEY, "team_id")

POINTS_FOR_WIN = 3
POINTS_FOR_DRAW = 1
RANKING_CRITERIA = ("points", "goal_difference", "goals_for")


def has_distinct_teams() -> Column:
    return col("home_team_id") != col("away_team_id")


def is_played() -> Column:
    """Check that a match is finished, with both full-time scores and distinct teams. Null also means not played."""
    has_scores = (
        col("home_score_fulltime").isNotNull() & col("away_score_fulltime").isNotNull()
    )
    return (col("status") == "FINISHED") & has_scores & has_distinct_teams()


def played_matches(matches: DataFrame, *required_cols: str) -> DataFrame:
    """Return the played matches where all `required_cols` are non-null."""
    played = matches.where(is_played())
    return filter_not_null(played, *required_cols) if required_cols else played


def match_goals() -> Column:
    return col("home_score_fulltime").cast("bigint") + col("away_score_fulltime")


def implied_winner() -> Column:
    """Derive 'HOME_TEAM', 'AWAY_TEAM' or 'DRAW' from the full-time scores, or null if either is missing."""
    home = col("home_score_fulltime")
    away = col("away_score_fulltime")
    return (
        when(home > away, "HOME_TEAM")
        .when(home < away, "AWAY_TEAM")
        .when(home == away, "DRAW")
    )


def own(column: str) -> Column:
    """Select the team's value from a `home_`/`away_` column pair in the output of `explode_team_sides`."""
    return when(col("at_home"), col(f"home_{column}")).otherwise(col(f"away_{column}"))


def opponent_value(column: str) -> Column:
    """Select the opponent's value from a `home_`/`away_` column pair in the output of `explode_team_sides`."""
    return when(col("at_home"), col(f"away_{column}")).otherwise(col(f"home_{column}"))


def explode_team_sides(matches: DataFrame) -> DataFrame:
    """Explode each match into one row per team in a single scan, adding `at_home`, `team_id` and `opponent_id`."""
    sides = matches.withColumn("at_home", explode(lit([True, False])))
    return sides.withColumns(
        {"team_id": own("team_id"), "opponent_id": opponent_value("team_id")}
    )


def explode_team_results(matches: DataFrame) -> DataFrame:
    """Apply `explode_team_sides` and add `goals_for`, `goals_against`, `result` ('W', 'D' or 'L') and `points`."""
    scored = own("score_fulltime")
    conceded = opponent_value("score_fulltime")
    return explode_team_sides(matches).withColumns(
        {
            "goals_for": scored,
            "goals_against": conceded,
            "result": when(scored > conceded, "W")
            .when(scored == conceded, "D")
            .otherwise("L"),
            "points": when(scored > conceded, POINTS_FOR_WIN)
            .when(scored == conceded, POINTS_FOR_DRAW)
            .otherwise(0),
        }
    )


def results_by_team(matches: DataFrame, *required_cols: str) -> DataFrame:
    """Apply `explode_team_results` to the played matches where all `required_cols` are non-null."""
    return explode_team_results(played_matches(matches, *required_cols))


def goal_margin() -> Column:
    return col("goals_for").cast("bigint") - col("goals_against")


def sum_if(condition: Column, value: Column | str) -> Column:
    """Sum `value` over the rows matching `condition`, returning 0 if no row in the group matches."""
    return F.sum(
        when(condition, col(value) if isinstance(value, str) else value).otherwise(0)
    )


def team_record_aggregates(
    *stat_names: str, among: Column | None = None, prefix: str = ""
) -> list[Column]:
    """Build aggregates for the named team statistics over `explode_team_results`, optionally filtered by `among`."""
    condition = lit(True) if among is None else among
    result = col("result")
    stat_exprs = {
        "played": lit(1),
        "won": (result == "W").cast("int"),
        "draw": (result == "D").cast("int"),
        "lost": (result == "L").cast("int"),
        "goals_for": "goals_for",
        "goals_against": "goals_against",
        "goal_difference": goal_margin(),
        "points": "points",
    }
    return [
        sum_if(condition, stat_exprs[name]).alias(prefix + name) for name in stat_names
    ]


def with_position(
    standings: DataFrame,
    groups: OrderedGroups,
    criteria: Sequence[str] = RANKING_CRITERIA,
) -> DataFrame:
    """Add each team's 1-based `position` in its league table, ordered by `criteria` descending and then team id."""
    ranked = groups.scan(
        standings, [*map(desc, criteria), "team_id"], position=row_number()
    )
    return ranked.withColumn("position", col("position").cast("int"))
