"""Scoring trends within a season, and comparisons between seasons and competitions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    count_distinct,
    grouping,
    when,
)

from touchline.operators.ordered import OrderedGroups, row_number, running_sum
from touchline.operators.results import (
    SEASON_KEY,
    TEAM_SEASON_KEY,
    match_goals,
    played_matches,
    team_record_aggregates,
    results_by_team,
)
from touchline.plans.dashboard.selection import Competitions, read_selected
from touchline.tables import FACT_MATCHES


def goals_by_matchday(matches: DataFrame, moving_matchdays: int = 5) -> DataFrame:
    """Compute goals per match for each matchday, over a moving range of matchday numbers, and season to date."""
    season_window = Window.partitionBy(*SEASON_KEY).orderBy(
        col("matchday").cast("bigint")
    )

    def average_goals_from(frame_start: int) -> Column:
        frame = season_window.rangeBetween(frame_start, Window.currentRow)
        return F.sum("goals").over(frame) / F.sum("matches").over(frame)

    averages = {
        "goals_per_match": col("goals") / col("matches"),
        "moving_average": average_goals_from(1 - moving_matchdays),
        "season_average": average_goals_from(Window.unboundedPreceding),
    }
    return (
        played_matches(matches, *SEASON_KEY, "matchday")
        .groupBy(*SEASON_KEY, "matchday")
        .agg(count("*").alias("matches"), F.sum(match_goals()).alias("goals"))
        .withColumns(averages)
    )


def running_totals(matches: DataFrame) -> DataFrame:
    """Compute cumulative goals and points per team and season. Matches with a null kick-off time sort last."""
    results = results_by_team(matches, *SEASON_KEY).select(
        *TEAM_SEASON_KEY,
        "match_timestamp",
        "match_id",
        "goals_for",
        "goals_against",
        "points",
    )
    totals = {
        f"total_{name}": running_sum(name)
        for name in ("goals_for", "goals_against", "points")
    }
    return (
        OrderedGroups(TEAM_SEASON_KEY, sized_by=results)
        .scan(
            results,
            [asc_nulls_last("match_timestamp"), "match_id"],
            game_no=row_number(),
            **totals,
        )
        .select(
            "match_id",
            "team_id",
            *SEASON_KEY,
            col("game_no").cast("int"),
            "goals_for",
            *totals,
        )
    )


def scoring_by_league(matches: DataFrame) -> DataFrame:
    """Roll up goals and outcome shares by season, by competition and overall.

    `level` distinguishes subtotal rows from rows with a null id.
    """
    # Count each match once, under its home team. Away teams contribute only to the distinct team count.
    home_records = (
        results_by_team(matches)
        .groupBy(*TEAM_SEASON_KEY)
        .agg(
            *team_record_aggregates(
                "played",
                "won",
                "draw",
                "lost",
                "goals_for",
                "goals_against",
                among=col("at_home"),
            )
        )
    )
    level = when(grouping("season_id") == 0, "season").when(
        grouping("competition_id") == 0, "competition"
    )
    match_count = F.sum("played")
    total_goals = F.sum(col("goals_for") + col("goals_against"))
    measures = {
        "matches": match_count,
        "teams": count_distinct("team_id"),
        "goals": total_goals,
        "goals_per_match": total_goals / match_count,
        "home_win_share": F.sum("won") / match_count,
        "draw_share": F.sum("draw") / match_count,
        "away_win_share": F.sum("lost") / match_count,
    }
    return (
        home_records.rollup(*SEASON_KEY)
        .agg(
            level.otherwise("all").alias("level"),
            *(value.alias(name) for name, value in measures.items()),
        )
        .select("level", *SEASON_KEY, *measures)
    )


def scoring_trend(
    spark: SparkSession, data_dir: str, competitions: Competitions = None
) -> DataFrame:
    """Return goals per season and matchday, with moving and season-to-date averages.

    The moving average spans five matchday numbers, including unplayed ones. Both averages are weighted by match count,
    so a matchday with few matches does not distort them.
    """
    return goals_by_matchday(read_selected(spark, data_dir, FACT_MATCHES, competitions))


def cumulative_goals(
    spark: SparkSession, data_dir: str, competitions: Competitions = None
) -> DataFrame:
    """Return each team's cumulative goals and points within each season.

    Each played match produces two rows, one per team. `game_no` numbers a team's matches in kick-off order.
    """
    return running_totals(read_selected(spark, data_dir, FACT_MATCHES, competitions))


def league_summary(
    spark: SparkSession, data_dir: str, competitions: Competitions = None
) -> DataFrame:
    """Summarize scoring and home advantage across seasons and competitions, with subtotals and a grand total.

    `level` is 'season', 'competition' or 'all'. Each row has the number of played matches, distinct teams and goals,
    and the shares of home wins, draws and away wins.
    """
    return scoring_by_league(read_selected(spark, data_dir, FACT_MATCHES, competitions))
