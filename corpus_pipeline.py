"""Build training shards from raw documents: filter, deduplicate, decontaminate, mix and shard.

Each stage takes the previous stage's output, read back from Parquet, and the directory containing the `labels` and
`benchmark` tables. Every stage except the last preserves its input columns. Null and empty texts pass through the
three filters, and every stage accepts an empty table.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from touchline.llm.decontamination import with_leaks
from touchline.llm.jaccard_join import drop_near_duplicates
from touchline.llm.mixing import mix_sources
from touchline.llm.offsets import file_order
from touchline.llm.queries import read_table
from touchline.llm.sharding import with_shards
from touchline.llm.toxicity import train_toxicity, with_toxicity
from touchline.sources.scratch import ScratchSpace

_OPERATOR_INPUT_COLUMNS = ("doc_id", "text", "source")


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity classifier on the labelled documents and drop documents predicted to be toxic."""
    model = train_toxicity(docs, read_table(spark, sf_dir, "labels"))
    return _apply_filter_stage(
        docs, lambda df: with_toxicity(df, model).where(col("predicted") == 0)
    )


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the lowest ID in each cluster of exact and near duplicates."""
    return drop_near_duplicates(docs, words=5, threshold=0.8)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    benchmark_df = read_table(spark, sf_dir, "benchmark")
    return _apply_filter_stage(
        docs, lambda df: with_leaks(df, benchmark_df).where(~col("contaminated"))
    )


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Interleave the sources, downsampling large ones to the average source weight."""
    return _apply_filter_stage(
        docs,
        lambda df: mix_sources(df).where("in_mixture").orderBy("slot", "source_offset"),
    )


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add `shard` and `slot` columns. Slots follow file order, so sources stay interleaved within each shard."""
    return with_shards(docs, order=file_order())


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", deduplicate),
    ("decontamination", decontaminate),
    ("mixing", mix),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, keeping only the latest output in the shared scratch directory."""
    docs = read_table(spark, sf_dir)
    scratch = ScratchSpace(spark)
    for _, stage in STAGES:
        docs = scratch.save(stage(spark, docs, sf_dir))
        scratch.keep_newest(1)
    return docs


def _apply_filter_stage(
    docs: DataFrame, filter_fn: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Return the rows kept by `filter_fn`, unchanged. Extra columns are temporarily renamed to avoid collisions."""
    safe_names = [
        name if name in _OPERATOR_INPUT_COLUMNS else f"column_{i}"
        for i, name in enumerate(docs.columns)
    ]
    return filter_fn(docs.toDF(*safe_names)).select(*safe_names).toDF(*docs.columns)
