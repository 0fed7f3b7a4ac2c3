"""Cluster teams across leagues by goals scored, goals conceded and draw rate."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, avg, col, count, lit, stddev_pop

from touchline.operators.results import SEASON_KEY, TEAM_SEASON_KEY, results_by_team
from touchline.sources.scratch import materialize_with_metrics
from touchline.sources.warehouse import read_table
from touchline.tables import FACT_MATCHES

_FEATURES = ("scored", "conceded", "draw_share")
# A standard deviation below this is floating-point noise, so the feature is treated as constant.
_MIN_STDDEV = 1e-12


def compute_style_features(matches: DataFrame, min_matches: int = 5) -> DataFrame:
    """Compute average goals for and against and the draw rate for team seasons with at least `min_matches` matches."""
    return (
        results_by_team(matches, *SEASON_KEY)
        .groupBy(*TEAM_SEASON_KEY)
        .agg(
            count("*").alias("matches"),
            avg("goals_for").alias("scored"),
            avg("goals_against").alias("conceded"),
            avg((col("result") == "D").cast("int")).alias("draw_share"),
        )
        .where(col("matches") >= min_matches)
        .drop("matches")
    )


def with_clusters(
    features: DataFrame, num_clusters: int = 5, seed: int = 1
) -> DataFrame:
    """Add a `cluster` column by running k-means on the features, scaled to unit standard deviation."""
    stddev_exprs = {name: stddev_pop(name) for name in _FEATURES}
    features, stddevs = materialize_with_metrics(features, **stddev_exprs)
    scaled_cols = [
        col(name) / stddev
        for name, stddev in stddevs.items()
        if stddev and stddev > _MIN_STDDEV
    ]
    if not scaled_cols:
        return features.withColumn("cluster", lit(0))
    vectors = features.withColumn("features", array_to_vector(array(scaled_cols)))
    model = KMeans(
        k=num_clusters, seed=seed, maxIter=100, tol=0.01, predictionCol="cluster"
    ).fit(vectors)
    return model.transform(vectors).drop("features")


def team_style_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group team seasons from all leagues into five playing-style clusters.

    Returns one row per team and season with at least five played matches. Cluster numbers are arbitrary labels.
    """
    return with_clusters(
        compute_style_features(read_table(spark, data_dir, FACT_MATCHES))
    )
