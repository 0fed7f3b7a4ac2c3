"""Connected components of the graph of teams and played matches. Ratings are only comparable within a component."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, least

from touchline.operators.components import connected_components
from touchline.operators.keyed import skew_join
from touchline.operators.results import played_matches
from touchline.sources.scratch import ScratchSpace, materialize
from touchline.sources.warehouse import read_table
from touchline.tables import FACT_MATCHES


def find_team_components(matches: DataFrame) -> DataFrame:
    """Return each team with its component's id (the minimum team id), team count and played match count."""
    team_cols = ("home_team_id", "away_team_id")
    pairs = (
        played_matches(matches)
        .groupBy(least(*team_cols).alias("a"), greatest(*team_cols).alias("b"))
        .count()
    )
    with ScratchSpace(matches.sparkSession) as scratch:
        edges = scratch.save(pairs)
        match_counts = edges.groupBy(col("a").alias("vertex")).agg(
            F.sum("count").alias("matches")
        )
        vertices = materialize(
            connected_components(edges, scratch).join(match_counts, "vertex", "left")
        )
    components = vertices.groupBy("label").agg(
        F.min("vertex").alias("component_id"),
        count("*").alias("component_teams"),
        F.sum("matches").alias("component_matches"),
    )
    return skew_join(
        vertices.select(col("vertex").alias("team_id"), "label"), components, ["label"]
    ).drop("label")


def team_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group teams into connected components, using played matches as edges.

    Returns one row per team, with the minimum team id in its component as `component_id`. Cup matches connect
    leagues; ratings are not comparable across components.
    """
    return find_team_components(read_table(spark, data_dir, FACT_MATCHES))
