"""Bounded sampling of labelled documents for classifier training."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, col, count_if, crc32, lit, xxhash64

from touchline.llm.frames import sanitize_text
from touchline.operators.keyed import union_all
from touchline.sources.scratch import ScratchSpace


def in_fold(num_folds: int, fold: int) -> Column:
    """Check whether the CRC-32 of the id string, modulo `num_folds`, equals `fold`. Null ids belong to no fold."""
    return (crc32(col("doc_id").cast("string").cast("binary")) % num_folds).eqNullSafe(
        fold
    )


def stratified_sample(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str,
    rows_per_class: int,
    scratch: ScratchSpace,
) -> DataFrame:
    """Sample up to `rows_per_class` documents per class, returning `text`, `label`, `weight` and `draw`.

    `draw` is a deterministic hash of the id, and `weight` is the number of labelled documents that a row represents.
    Labels other than 0 and 1, and labels without a matching document, are ignored. Conflicting labels for an id are
    resolved by majority vote, with ties going to 1. If an id has several texts, the one that sorts first is used.
    """
    label_value = col(label_col).cast("double")
    majority_labels = (
        labels.where(label_value.isin(0, 1))
        .groupBy("doc_id")
        .agg((avg(label_value) >= 0.5).cast("int").alias("label"))
    )
    matched_labels, class_counts = scratch.save_measured(
        majority_labels.join(
            docs.select("doc_id").distinct(), "doc_id", "left_semi"
        ).withColumn("draw", xxhash64("doc_id")),
        zeros=count_if(col("label") == 0),
        ones=count_if(col("label") == 1),
    )
    sampled_labels = union_all(
        matched_labels.where(col("label") == class_label)
        .orderBy("draw")
        .limit(rows_per_class)
        .withColumn("weight", lit(max(1.0, class_count / rows_per_class)))
        for class_label, class_count in enumerate(
            (class_counts["zeros"], class_counts["ones"])
        )
    )
    sampled_docs = docs.select("doc_id", "text").join(
        broadcast(sampled_labels), "doc_id"
    )
    return scratch.save(
        sampled_docs.groupBy("draw", "label", "weight").agg(
            F.min(sanitize_text()).alias("text")
        )
    )
