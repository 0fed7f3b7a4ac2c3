"""Win, draw and loss probabilities from multinomial logistic regression on both teams' previous results."""

from __future__ import annotations

import logging
from datetime import date

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    avg,
    coalesce,
    col,
    count,
    count_if,
    get,
    lit,
    struct,
    unix_date,
    when,
    zeroifnull,
)

from touchline.operators.keyed import skew_join
from touchline.operators.results import (
    implied_winner,
    played_matches,
    team_record_aggregates,
    explode_team_results,
)
from touchline.plans.models.goals import TEST_START
from touchline.sources.scratch import ScratchSpace, materialize
from touchline.sources.warehouse import (
    ParquetWarehouse,
    get_output_warehouse,
    read_table,
)
from touchline.tables import BIGINT, DOUBLE, FACT_MATCHES, Table

log = logging.getLogger(__name__)

# Maps each outcome to its probability column, in label order.
OUTCOMES = {"HOME_TEAM": "p_home", "DRAW": "p_draw", "AWAY_TEAM": "p_away"}
MODEL_FOLDER = "outcome_model"
OUTCOME_SCORES = Table(
    "outcome_model_scores",
    key=(),
    columns={"matches": BIGINT, "log_loss": DOUBLE, "baseline_log_loss": DOUBLE},
)

# Pseudo-count of draws. Shrinks features towards zero for teams with few matches.
_PRIOR_MATCHES = 10
_MIN_PROBABILITY = 1e-6


def build_match_examples(matches: DataFrame) -> DataFrame:
    """Build the `label` and home-minus-away `features` for each played match that has a date.

    The features are all-time goal margin, past-year goal margin, and wins minus losses over the last five match days.
    They use only earlier dates to avoid leakage. Aggregating to one row per team and day bounds window partition size.
    """
    played = played_matches(matches, "match_date")
    daily_aggs = team_record_aggregates("played", "won", "lost", "goal_difference")
    daily_stats = (
        explode_team_results(played).groupBy("team_id", "match_date").agg(*daily_aggs)
    )
    team_window = Window.partitionBy("team_id").orderBy(unix_date("match_date"))

    def smoothed_mean(value: Column, window: WindowSpec) -> Column:
        return zeroifnull(
            F.sum(value).over(window) / (F.sum("played").over(window) + _PRIOR_MATCHES)
        )

    features = {
        "margin": smoothed_mean(
            col("goal_difference"),
            team_window.rowsBetween(Window.unboundedPreceding, -1),
        ),
        "year_margin": smoothed_mean(
            col("goal_difference"), team_window.rangeBetween(-365, -1)
        ),
        "form": smoothed_mean(
            col("won") - col("lost"), team_window.rowsBetween(-5, -1)
        ),
    }
    team_features = daily_stats.select(
        "match_date",
        "team_id",
        struct(*(value.alias(name) for name, value in features.items())),
    )
    for side in ("home", "away"):
        join_keys = ["match_date", f"{side}_team_id"]
        played = skew_join(played, team_features.toDF(*join_keys, side), join_keys)
    return played.select(
        "match_id",
        "match_date",
        (array_position(lit(list(OUTCOMES)), implied_winner()) - 1)
        .cast("int")
        .alias("label"),
        array(*(col("home")[name] - col("away")[name] for name in features)).alias(
            "features"
        ),
    )


def fit_outcome_model(examples: DataFrame) -> LogisticRegressionModel:
    """Fit the model, adding one example with all-zero features per outcome so that every class is represented."""
    priors = examples.sparkSession.range(len(OUTCOMES), numPartitions=1).select(
        col("id").cast("int").alias("label"), lit([0.0, 0.0, 0.0]).alias("features")
    )
    train_df = (
        examples.select(*priors.columns)
        .unionByName(priors)
        .withColumn("features", array_to_vector("features"))
    )
    return LogisticRegression(family="multinomial", regParam=0.001, tol=1e-5).fit(
        train_df
    )


def predict_outcomes(examples: DataFrame, model: LogisticRegressionModel) -> DataFrame:
    """Return each match's actual outcome and the three predicted probabilities, which are positive and sum to 1."""
    predictions = model.transform(
        examples.withColumn("features", array_to_vector("features"))
    )
    scale = 1 - len(OUTCOMES) * _MIN_PROBABILITY
    probabilities = {
        name: _MIN_PROBABILITY + scale * col("chances")[i]
        for i, name in enumerate(OUTCOMES.values())
    }
    return predictions.withColumn("chances", vector_to_array("probability")).select(
        "match_id",
        get(lit(list(OUTCOMES)), "label").alias("actual"),
        *(prob.alias(name) for name, prob in probabilities.items()),
    )


def compute_log_losses(
    predictions: DataFrame, class_priors: dict[str, float]
) -> DataFrame:
    """Compute the mean log loss of the predictions and of a baseline that always predicts `class_priors`."""

    def mean_log_loss(probabilities: dict[str, Column | float]) -> Column:
        return avg(
            -F.log(
                coalesce(
                    *(
                        when(col("actual") == name, prob)
                        for name, prob in probabilities.items()
                    )
                )
            )
        )

    return predictions.select(
        count("*").alias("matches"),
        mean_log_loss({name: col(column) for name, column in OUTCOMES.items()}).alias(
            "log_loss"
        ),
        mean_log_loss(class_priors).alias("baseline_log_loss"),
    )


def train_and_test(
    matches: DataFrame, test_start: date, warehouse: ParquetWarehouse
) -> DataFrame:
    """Train on matches before `test_start` and predict the rest. Save the model and its metrics to the warehouse."""
    is_training = col("match_date") < test_start
    prior_exprs = {
        name: (count_if(is_training & (col("label") == label)) + 1)
        / (count_if(is_training) + len(OUTCOMES))
        for label, name in enumerate(OUTCOMES)
    }
    with ScratchSpace(matches.sparkSession) as scratch:
        examples, class_priors = scratch.save_measured(
            build_match_examples(matches), **prior_exprs
        )
        model = fit_outcome_model(examples.where(is_training))
        predictions = materialize(predict_outcomes(examples.where(~is_training), model))
    model.save(f"{warehouse.root}/{MODEL_FOLDER}/{model.uid}")
    scores = warehouse.replace(
        OUTCOME_SCORES, compute_log_losses(predictions, class_priors), note=model.uid
    )
    log.info("Outcome model %s: %s", model.uid, scores.first().asDict())
    return predictions


def load_outcome_model(warehouse: ParquetWarehouse) -> LogisticRegressionModel:
    """Load the model referenced by the current version of the scores table."""
    return LogisticRegressionModel.load(
        f"{warehouse.root}/{MODEL_FOLDER}/{warehouse.version(OUTCOME_SCORES).note}"
    )


def match_outcome_model(
    spark: SparkSession,
    data_dir: str,
    test_start: date = TEST_START,
    target: str | None = None,
) -> DataFrame:
    """Train and save a match outcome model, and predict probabilities for the test set.

    Returns one row per played match on or after `test_start`. The test log loss of the model and of a class-prior
    baseline are logged and written to the outcome_model_scores table.
    """
    return train_and_test(
        read_table(spark, data_dir, FACT_MATCHES),
        test_start,
        get_output_warehouse(spark, target),
    )
