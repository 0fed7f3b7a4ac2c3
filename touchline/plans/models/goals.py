"""Poisson goals model (Maher, 1982), with the goal and points forecasts derived from it.

A team's expected goals are the home or away mean, times its attack, times its opponent's defence. Both strengths
are 1 for an average or unseen team; a defence above 1 concedes more than average.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_prepend,
    coalesce,
    col,
    count,
    exp,
    get,
    lit,
    ln,
    sqrt,
    when,
    zeroifnull,
    zip_with,
)

from touchline.operators.keyed import skew_join
from touchline.operators.resident import PartitionedCache
from touchline.operators.results import (
    POINTS_FOR_DRAW,
    POINTS_FOR_WIN,
    SEASON_KEY,
    TEAM_SEASON_KEY,
    has_distinct_teams,
    is_played,
    opponent_value,
    own,
    played_matches,
    results_by_team,
    explode_team_sides,
)
from touchline.sources.scratch import ScratchSpace
from touchline.sources.warehouse import (
    ParquetWarehouse,
    create_scratch_warehouse,
    get_output_warehouse,
    read_table,
)
from touchline.tables import BIGINT, DOUBLE, FACT_MATCHES, Table

TEST_START = date(2024, 7, 1)
MID_SEASON = date(2024, 1, 1)

# Pseudo-count added to observed and expected goals. Shrinks strengths towards 1 for teams with few matches.
_PRIOR_GOALS = 15.0
# Convergence threshold on the maximum relative change in strength per iteration.
TOLERANCE = 1e-5
_MAX_SWEEPS = 500
_SWEEP_HISTORY_SIZE = 8
# With this scale factor, the logistic function approximates the normal CDF to within 0.01.
_PROBIT_TO_LOGIT_SCALE = 1.702

TEAM_STRENGTHS = Table(
    "team_strengths",
    ("team_id",),
    {"team_id": BIGINT, "attack": DOUBLE, "defence": DOUBLE},
)


@dataclass(frozen=True)
class GoalsModel:
    home_mean: float
    away_mean: float
    strengths: DataFrame

    def predict(self, fixtures: DataFrame) -> DataFrame:
        """Add each side's expected goals as `home_expected` and `away_expected`."""
        for side in ("home", "away"):
            strengths = self.strengths.toDF(
                *(f"{side}_{name}" for name in self.strengths.columns)
            )
            fixtures = skew_join(fixtures, strengths, [f"{side}_team_id"], "left")
        strength_cols = ["home_attack", "home_defence", "away_attack", "away_defence"]
        expected_goals = {
            "home_expected": self.home_mean * col("home_attack") * col("away_defence"),
            "away_expected": self.away_mean * col("away_attack") * col("home_defence"),
        }
        return (
            fixtures.fillna(1.0, strength_cols)
            .withColumns(expected_goals)
            .drop(*strength_cols)
        )


def fit_goals_model(
    matches: DataFrame,
    cutoff: date,
    warehouse: ParquetWarehouse,
    tolerance: float = TOLERANCE,
) -> GoalsModel:
    """Fit the model on matches played before `cutoff` and write the team strengths to the warehouse.

    Each strength is the ratio of observed goals to the goals expected given the opponents' defence or attack.
    High scores are not capped. Negative goal counts are invalid and are excluded.
    """
    at_home = col("at_home")
    results = results_by_team(matches.where(col("match_date") < cutoff)).where(
        col("goals_for") >= 0
    )
    matchups = results.groupBy("team_id", "opponent_id", "at_home").agg(
        count("*").alias("matches"), F.sum("goals_for").alias("goals")
    )

    def mean_goals(condition: Column) -> Column:
        """Return mean goals per match, with add-one smoothing so that it is positive even without data."""
        goals, match_count = (
            zeroifnull(F.sum(when(condition, col(name)))) + 1
            for name in ("goals", "matches")
        )
        return goals / match_count

    with ScratchSpace(matches.sparkSession) as scratch, ScratchSpace(
        matches.sparkSession
    ) as checkpoints:
        matchups, means = scratch.save_measured(
            matchups, home=mean_goals(at_home), away=mean_goals(~at_home)
        )
        venue_mean = when(at_home, means["home"]).otherwise(means["away"])
        matchups = matchups.select(
            "team_id",
            "opponent_id",
            "goals",
            (col("matches") * venue_mean).alias("par"),
        )
        with PartitionedCache(matchups, "team_id") as by_team, PartitionedCache(
            matchups, "opponent_id"
        ) as by_opponent:
            defence = _solve_defence(by_team, by_opponent, tolerance, checkpoints)
            attack = _estimate_strength(by_opponent, "team_id", defence)
            strengths = attack.toDF("team_id", "attack").join(
                defence.toDF("team_id", "defence"), "team_id", "full"
            )
            return GoalsModel(
                means["home"],
                means["away"],
                warehouse.replace(TEAM_STRENGTHS, strengths.fillna(1.0)),
            )


def _solve_defence(
    by_team: PartitionedCache,
    by_opponent: PartitionedCache,
    tolerance: float,
    checkpoints: ScratchSpace,
) -> DataFrame:
    """Solve for defence strengths by fixed-point iteration, alternating attack and defence updates.

    Plain iteration converges slowly, so Anderson acceleration (Anderson, 1965) starts each iteration from the weighted
    combination of recent iterates that minimises the residual. Iterates (`results`) and residuals (`changes`) are
    stored in a DataFrame on a log scale, latest first.
    """
    empty_history = array().cast("array<double>")
    opponents = by_opponent.rows.select("opponent_id").distinct()
    state = opponents.withColumns({"results": empty_history, "changes": empty_history})
    weights, gram_matrix = [], np.zeros((0, 0))
    for _ in range(_MAX_SWEEPS):
        terms = zip_with(
            "results", lit(weights).cast("array<double>"), lambda x, weight: x * weight
        )
        state = state.withColumn(
            "start", aggregate(terms, lit(0.0), lambda acc, x: acc + x)
        )
        attack = _estimate_strength(
            by_opponent,
            "team_id",
            state.select("opponent_id", exp("start").alias("strength")),
        )
        latest = {"results": ln("strength"), "changes": ln("strength") - col("start")}
        history = {
            name: F.slice(array_prepend(name, value), 1, _SWEEP_HISTORY_SIZE)
            for name, value in latest.items()
        }
        defence = _estimate_strength(by_team, "opponent_id", attack)
        updated = state.join(defence.hint("shuffle_hash"), "opponent_id").withColumns(
            history
        )
        residuals = [get("changes", lag) for lag in range(_SWEEP_HISTORY_SIZE)]
        state, metrics = checkpoints.save_measured(
            updated.select("opponent_id", *history),
            largest=zeroifnull(F.max(F.abs(residuals[0]))),
            products=array(*(F.sum(residuals[0] * residual) for residual in residuals)),
        )
        checkpoints.keep_newest(1)
        if metrics["largest"] <= tolerance:
            return state.select("opponent_id", exp(get("results", 0)).alias("strength"))

        gram_matrix = np.pad(gram_matrix, (1, 0))[
            :_SWEEP_HISTORY_SIZE, :_SWEEP_HISTORY_SIZE
        ]
        gram_matrix[0] = gram_matrix[:, 0] = metrics["products"][: len(gram_matrix)]
        raw_weights = np.linalg.solve(
            gram_matrix + 1e-9 * np.diag(gram_matrix.diagonal()),
            np.ones(len(gram_matrix)),
        )
        weights = (raw_weights / raw_weights.sum()).tolist()
    raise ArithmeticError(f"The strengths did not settle in {_MAX_SWEEPS} sweeps")


def _estimate_strength(
    matchups: PartitionedCache, group_key: str, opposing_strengths: DataFrame
) -> DataFrame:
    """Estimate the strength for each `group_key`, given the id and `strength` of the opposing side."""
    expected_goals = F.sum(col("par") * col("strength"))
    strength = (F.sum("goals") + _PRIOR_GOALS) / (expected_goals + _PRIOR_GOALS)
    return (
        matchups.join(opposing_strengths)
        .groupBy(group_key)
        .agg(strength.alias("strength"))
    )


def predict_goals(matches: DataFrame, model: GoalsModel, start_date: date) -> DataFrame:
    """Predict the goals of every match on or after `start_date`, whether played or not."""
    return model.predict(
        matches.where((col("match_date") >= start_date) & has_distinct_teams())
    ).select(
        "match_id",
        "home_team_id",
        "away_team_id",
        coalesce(is_played(), lit(False)).alias("is_played"),
        col("home_expected").alias("predicted_home_goals"),
        col("away_expected").alias("predicted_away_goals"),
    )


def expected_points(goals_for: Column, goals_against: Column) -> Column:
    """Compute expected match points from both sides' expected goals, assuming a normally distributed goal margin."""

    def prob_margin_above(threshold: float) -> Column:
        return 1 / (
            1
            + exp(
                _PROBIT_TO_LOGIT_SCALE
                * (threshold - goals_for + goals_against)
                / sqrt(goals_for + goals_against)
            )
        )

    p_win = prob_margin_above(0.5)
    p_win_or_draw = prob_margin_above(-0.5)
    return POINTS_FOR_WIN * p_win + POINTS_FOR_DRAW * (p_win_or_draw - p_win)


def forecast_points(matches: DataFrame, model: GoalsModel, cutoff: date) -> DataFrame:
    """Sum actual points before `cutoff` and expected points from then on, for teams with matches in both periods."""
    played = played_matches(matches, *SEASON_KEY)
    is_before_cutoff = col("match_date") < cutoff
    actuals = (
        results_by_team(played.where(is_before_cutoff))
        .groupBy(*TEAM_SEASON_KEY)
        .agg(count("*").alias("played_before"), F.sum("points").alias("points_before"))
    )
    fixtures = played.where(~is_before_cutoff).select(
        *SEASON_KEY, "home_team_id", "away_team_id"
    )
    projections = (
        explode_team_sides(model.predict(fixtures))
        .groupBy(*TEAM_SEASON_KEY)
        .agg(
            count("*").alias("remaining"),
            F.sum(expected_points(own("expected"), opponent_value("expected"))).alias(
                "gain"
            ),
        )
    )
    forecast = actuals.join(projections, list(TEAM_SEASON_KEY))
    return forecast.withColumn(
        "forecast_points", col("points_before") + col("gain")
    ).drop("gain")


def team_goals_model(
    spark: SparkSession,
    data_dir: str,
    test_start: date = TEST_START,
    target: str | None = None,
) -> DataFrame:
    """Fit attack and defence strengths on matches before `test_start` and predict goals for the rest.

    Returns one row per match between two distinct teams on or after that date; `is_played` flags the rows usable for
    evaluation. The strengths are written to the team_strengths table.
    """
    matches = read_table(spark, data_dir, FACT_MATCHES)
    return predict_goals(
        matches,
        fit_goals_model(matches, test_start, get_output_warehouse(spark, target)),
        test_start,
    )


def season_points_forecast(
    spark: SparkSession, data_dir: str, cutoff: date = MID_SEASON
) -> DataFrame:
    """Forecast each team's final points as of `cutoff`.

    Returns one row per team and season with played matches on both sides of the cutoff. The forecast uses the later
    fixtures but not their scores, so it can be backtested against the actual final points.
    """
    matches = read_table(spark, data_dir, FACT_MATCHES)
    return forecast_points(
        matches,
        fit_goals_model(matches, cutoff, create_scratch_warehouse(spark)),
        cutoff,
    )
