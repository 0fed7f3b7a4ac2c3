"""Opponent-adjusted team ratings, where the difference between two ratings is the expected goal margin.

The ratings solve one equation per team, regularised by `PRIOR_MATCHES` virtual draws against an average team:

    (matches + PRIOR_MATCHES) * rating = goal_difference + PRIOR_MATCHES * AVERAGE_RATING + opponents' ratings

The system is sparse, symmetric and positive definite, so it is solved by conjugate gradients with a Jacobi
preconditioner. The Chronopoulos and Gear (1989) variant needs one pass over the matchups per iteration.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, zeroifnull

from touchline.operators.resident import PartitionedCache
from touchline.operators.results import team_record_aggregates, results_by_team
from touchline.sources.scratch import ScratchSpace, materialize
from touchline.sources.warehouse import read_table
from touchline.tables import FACT_MATCHES

AVERAGE_RATING = 100.0
PRIOR_MATCHES = 10
_MAX_STEPS = 1000


def compute_margin_ratings(matches: DataFrame, tolerance: float = 1e-7) -> DataFrame:
    """Compute each team's match count, goal difference and rating, to within `tolerance` of the exact solution."""
    spark = matches.sparkSession
    with ScratchSpace(spark) as scratch, ScratchSpace(spark) as checkpoints:
        matchups = scratch.save(
            results_by_team(matches)
            .groupBy("team_id", "opponent_id")
            .agg(
                count("*").alias("meetings"), *team_record_aggregates("goal_difference")
            )
        )
        totals = F.sum("meetings").alias("matches"), F.sum("goal_difference").alias(
            "goal_difference"
        )
        teams = scratch.save(matchups.groupBy("team_id").agg(*totals))
        with PartitionedCache(
            matchups.drop("goal_difference"), "opponent_id"
        ) as by_opponent:
            ratings = _solve_ratings(teams, by_opponent, tolerance, checkpoints)
        return materialize(teams.join(ratings.hint("shuffle_hash"), "team_id"))


def _solve_ratings(
    teams: DataFrame,
    matchups: PartitionedCache,
    tolerance: float,
    checkpoints: ScratchSpace,
) -> DataFrame:
    """Solve for each team's `rating`. Vectors stay distributed; only three scalars reach the driver per iteration."""
    state = teams.select(
        "team_id",
        (col("matches") + PRIOR_MATCHES).alias("weight"),
        lit(AVERAGE_RATING).alias("rating"),
        col("goal_difference").cast("double").alias("residual"),
        *(lit(0.0).alias(name) for name in ("image", "direction", "direction_image")),
    )
    scaled_residual = col("residual") / col("weight")
    metric_exprs = {
        "norm": F.sum(scaled_residual * col("residual")),
        "curvature": F.sum(scaled_residual * col("image")),
        # The matrix is diagonally dominant by a margin of PRIOR_MATCHES, which bounds the error of every rating.
        "error_bound": zeroifnull(F.max(F.abs("residual"))) / PRIOR_MATCHES,
    }
    momentum = step_size = prev_norm = 0.0
    for _ in range(_MAX_STEPS):
        state, metrics = checkpoints.save_measured(
            _conjugate_gradient_step(state, matchups, momentum, step_size),
            **metric_exprs,
        )
        checkpoints.keep_newest(1)
        if metrics["error_bound"] <= tolerance:
            return state.select("team_id", "rating")

        norm = metrics["norm"]
        curvature = metrics["curvature"]
        if prev_norm:
            momentum = norm / prev_norm
            curvature -= momentum * norm / step_size
        step_size, prev_norm = norm / curvature, norm
    raise ArithmeticError(f"The ratings did not converge in {_MAX_STEPS} steps")


def _conjugate_gradient_step(
    state: DataFrame, matchups: PartitionedCache, momentum: float, step_size: float
) -> DataFrame:
    """Update the search direction, ratings and residuals, then recompute the matrix-vector product.

    `residual` is the residual of a team's equation and `weight` is its diagonal entry. `image` is the system matrix
    times the preconditioned residual (residual / weight); `direction_image` is the matrix times the search direction.
    """
    scaled_residual = col("residual") / col("weight")
    direction_updates = {
        "direction": scaled_residual + momentum * col("direction"),
        "direction_image": col("image") + momentum * col("direction_image"),
    }
    solution_updates = {
        "rating": col("rating") + step_size * col("direction"),
        "residual": col("residual") - step_size * col("direction_image"),
    }
    updated = (
        state.withColumns(direction_updates).withColumns(solution_updates).drop("image")
    )
    opponent_residuals = matchups.join(
        updated.select(
            col("team_id").alias("opponent_id"), scaled_residual.alias("scaled")
        )
    )
    off_diagonal_sums = opponent_residuals.groupBy("team_id").agg(
        F.sum(col("meetings") * col("scaled")).alias("pull")
    )
    joined = updated.join(off_diagonal_sums.hint("shuffle_hash"), "team_id")
    return joined.withColumn("image", col("residual") - col("pull")).drop("pull")


def adjusted_team_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rate teams by goal margin, adjusted for opponent strength so that leagues can be compared.

    Returns one row per team. Ratings average 100, and the difference between two is the expected goal margin.
    """
    return compute_margin_ratings(read_table(spark, data_dir, FACT_MATCHES))
