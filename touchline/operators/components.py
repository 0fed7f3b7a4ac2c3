"""Connected components by local contraction (Łącki, Mirrokni and Włodarczyk, 2018).

Each iteration merges every vertex into the minimum-hash vertex within two hops, using a new hash seed. This removes
a constant fraction of the vertices regardless of topology, so even a long chain converges in a logarithmic number
of iterations, each on a smaller graph, and a league or a star converges in one. Iterations use only aggregations
and joins; adjacency lists are never collected.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    min_by,
    stack,
    when,
    xxhash64,
)

from touchline.operators.keyed import skew_join
from touchline.sources.scratch import ScratchSpace


def connected_components(edges: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Return each `vertex` with a representative vertex of its connected component as `label`.

    `edges` has columns `a` and `b` and must not contain self-loops. The result is backed by tables in `scratch`.
    """
    mappings: list[DataFrame] = []
    while True:
        mapping = scratch.save(_label_by_min_hash_neighbor(edges, seed=len(mappings)))
        mappings.append(mapping)
        edges, metrics = scratch.save_measured(
            _contract_edges(edges, mapping), edges=count("*")
        )
        if not metrics["edges"]:
            break

    labels = mappings.pop()
    for mapping in reversed(mappings):
        joined = skew_join(mapping, labels.toDF("label", "final"), ["label"], "left")
        labels = joined.select("vertex", coalesce("final", "label").alias("label"))
    return labels


def _label_by_min_hash_neighbor(edges: DataFrame, seed: int) -> DataFrame:
    """Return each `vertex` with the minimum-hash vertex within two hops as its `label`."""

    def vertex_hash(vertex: str) -> Column:
        return xxhash64(lit(seed), vertex)

    def select_min_hash_label(candidates: DataFrame) -> DataFrame:
        return candidates.groupBy("vertex").agg(
            min_by("label", vertex_hash("label")).alias("label")
        )

    symmetric_edges = edges.select(
        stack(lit(2), "a", "b", "b", "a").alias("vertex", "neighbour")
    )
    min_endpoint = when(
        vertex_hash("vertex") < vertex_hash("neighbour"), col("vertex")
    ).otherwise(col("neighbour"))
    one_hop_labels = select_min_hash_label(
        symmetric_edges.withColumn("label", min_endpoint)
    )
    return select_min_hash_label(
        skew_join(
            symmetric_edges, one_hop_labels.toDF("neighbour", "label"), ["neighbour"]
        )
    )


def _contract_edges(edges: DataFrame, mapping: DataFrame) -> DataFrame:
    for endpoint in ("a", "b"):
        edges = skew_join(edges, mapping.toDF(endpoint, f"new_{endpoint}"), [endpoint])
    cross_edges = edges.where(col("new_a") != col("new_b"))
    return cross_edges.select(
        least("new_a", "new_b").alias("a"), greatest("new_a", "new_b").alias("b")
    ).distinct()
