"""Team trends: streaks, season-over-season changes and half-time turnarounds."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    avg,
    col,
    count,
    count_if,
    inline,
    lit,
    max_by,
    struct,
    when,
)

from touchline.operators.keyed import skew_join, filter_not_null
from touchline.operators.ordered import (
    OrderedGroups,
    WindowScan,
    lag,
    row_number,
    running_sum,
)
from touchline.operators.results import (
    POINTS_FOR_WIN,
    SEASON_KEY,
    TEAM_SEASON_KEY,
    opponent_value,
    own,
    results_by_team,
    sum_if,
)
from touchline.sources.scratch import materialize
from touchline.sources.warehouse import read_table
from touchline.tables import FACT_MATCHES

# Maps each streak type to the results that extend it.
_STREAK_TYPES = {"W": ["W"], "D": ["D"], "L": ["L"], "unbeaten": ["W", "D"]}


def compute_streaks(matches: DataFrame) -> DataFrame:
    """Compute each team's longest streaks and current streak across all competitions."""
    results = results_by_team(matches, "match_timestamp").select(
        "team_id", "match_timestamp", "match_id", "result"
    )
    return OrderedGroups(["team_id"], sized_by=results).apply(
        results, _compute_longest_streaks
    )


def _compute_longest_streaks(results: DataFrame, scan: WindowScan) -> DataFrame:
    """Find streaks using gaps and islands: the running count of streak-breaking results serves as the streak id."""
    result = col("result")
    streak_type = col("kind")
    break_counts = {
        f"breaks_{name}": running_sum((~result.isin(outcomes)).cast("int"))
        for name, outcomes in _STREAK_TYPES.items()
    }
    numbered_results = scan(
        results, ["match_timestamp", "match_id"], number=row_number(), **break_counts
    )
    streak_keys = [
        struct(
            lit(name).alias("kind"),
            when(result.isin(outcomes), col(f"breaks_{name}")).alias("run"),
        )
        for name, outcomes in _STREAK_TYPES.items()
    ]
    streaks = (
        filter_not_null(
            numbered_results.select("team_id", "number", inline(array(streak_keys))),
            "run",
        )
        .groupBy("team_id", "kind", "run")
        .agg(count("*").alias("length"), F.max("number").alias("end"))
    )

    def max_streak_length(type_name: str) -> Column:
        return F.max(when(streak_type == type_name, col("length")).otherwise(0))

    same_result_streak_end = when(streak_type != "unbeaten", col("end"))
    return streaks.groupBy("team_id").agg(
        F.max("end").alias("matches"),
        max_streak_length("W").alias("longest_wins"),
        max_streak_length("unbeaten").alias("longest_unbeaten"),
        max_streak_length("L").alias("longest_losses"),
        max_by("kind", same_result_streak_end).alias("current_result"),
        max_by("length", same_result_streak_end).alias("current_length"),
    )


def compute_season_changes(matches: DataFrame) -> DataFrame:
    """Compare each team's points per match with the competition's previous season, if the team played in it."""
    team_seasons = materialize(
        results_by_team(matches, *SEASON_KEY)
        .groupBy(*TEAM_SEASON_KEY)
        .agg(
            count("*").alias("played"),
            avg("points").alias("points_per_match"),
            F.min("match_date").alias("start"),
        )
    )
    seasons = team_seasons.groupBy(*SEASON_KEY).agg(F.min("start").alias("start"))
    competition_groups = OrderedGroups(["competition_id"], sized_by=seasons)
    season_numbers = competition_groups.scan(
        seasons, [asc_nulls_last("start"), "season_id"], season_no=row_number()
    )
    with_season_no = skew_join(
        team_seasons,
        season_numbers.select(*SEASON_KEY, col("season_no").cast("int")),
        SEASON_KEY,
    )

    with_previous = competition_groups.subdivided("team_id").scan(
        with_season_no,
        ["season_no"],
        before=lag(struct("season_no", "points_per_match")),
    )
    previous_rate = when(
        col("before.season_no") == col("season_no") - 1, col("before.points_per_match")
    )
    return with_previous.select(
        *TEAM_SEASON_KEY,
        "season_no",
        "played",
        "points_per_match",
        previous_rate.alias("previous_points_per_match"),
        (col("points_per_match") - previous_rate).alias("change"),
    )


def compute_turnarounds(matches: DataFrame) -> DataFrame:
    """Count half-time leads and deficits per team and season, with the points dropped or recovered from them."""
    led = own("score_halftime") > opponent_value("score_halftime")
    trailed = own("score_halftime") < opponent_value("score_halftime")
    won = col("result") == "W"
    return (
        results_by_team(
            matches, *SEASON_KEY, "home_score_halftime", "away_score_halftime"
        )
        .groupBy(*TEAM_SEASON_KEY)
        .agg(
            count("*").alias("matches"),
            count_if(led).alias("led"),
            count_if(trailed).alias("trailed"),
            count_if(trailed & won).alias("comeback_wins"),
            count_if(led & ~won).alias("leads_lost"),
            sum_if(trailed, "points").alias("points_recovered"),
            sum_if(led, POINTS_FOR_WIN - col("points")).alias("points_dropped"),
        )
    )


def team_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each team's longest winning, unbeaten and losing streaks, and its current streak.

    One row per team. Streaks span competitions and seasons, with matches ordered by kick-off time.
    """
    return compute_streaks(read_table(spark, data_dir, FACT_MATCHES))


def season_over_season(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each team's points per match with the previous season of the same competition.

    Seasons are numbered by first match date, since their ids may not be chronological. `change` is null for a team
    that did not play in the previous season.
    """
    return compute_season_changes(read_table(spark, data_dir, FACT_MATCHES))


def halftime_turnarounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how often teams recover from half-time deficits or lose half-time leads.

    One row per team and season, covering played matches with a known half-time score.
    """
    return compute_turnarounds(read_table(spark, data_dir, FACT_MATCHES))
