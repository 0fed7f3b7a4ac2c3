"""Run each operator with production settings on the `documents`, `labels` and `benchmark` tables in a directory."""

from __future__ import annotations

import os
from zlib import crc32

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    length,
    lit,
    octet_length,
    sha2,
    size,
    zeroifnull,
)

from touchline.llm.arrays import split_segments
from touchline.llm.decontamination import with_leaks
from touchline.llm.edit_join import edit_classes
from touchline.llm.frames import sanitize_text
from touchline.llm.jaccard_join import jaccard_classes
from touchline.llm.labels import in_fold
from touchline.llm.mixing import mix_sources
from touchline.llm.personal_data import (
    HIGH_CONFIDENCE_KINDS,
    format_spans,
    train_span_classifier,
    with_personal_data,
)
from touchline.llm.quality import train_quality, with_quality
from touchline.llm.sharding import EIGHT_EQUAL_SHARDS, assign_shard, with_shards
from touchline.llm.token_counts import with_token_counts
from touchline.llm.token_files import read_tokens, write_tokens
from touchline.llm.toxicity import train_toxicity, with_toxicity
from touchline.sources.scratch import new_scratch_dir


def read_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def edit_distance_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate cluster by edit distance."""
    return edit_classes(read_table(spark, data_dir))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag benchmark contamination in each document and list the leaked items and their positions."""
    flagged_docs = with_leaks(
        read_table(spark, data_dir), read_table(spark, data_dir, "benchmark")
    )
    return flagged_docs.select("doc_id", "contaminated", "leaks")


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's cluster and match count, using a Jaccard threshold of 0.85 on four-word shingles."""
    return jaccard_classes(read_table(spark, data_dir), words=4, threshold=0.85)


def token_counts(
    spark: SparkSession, data_dir: str, model_file: str | None = None, limit: int = 4096
) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds a context window of `limit` tokens."""
    counts = with_token_counts(
        read_table(spark, data_dir),
        model_file or _tokenizer_path("piece_bpe_32k.model"),
    )
    n_bytes = zeroifnull(octet_length("text")).cast("bigint").alias("n_bytes")
    return counts.select(
        "doc_id", n_bytes, "n_tokens", (col("n_tokens") > limit).alias("over_limit")
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and offending sentences, holding out a fifth of labels for evaluation."""
    docs = read_table(spark, data_dir)
    held_out = in_fold(5, 0)
    model = train_toxicity(docs, read_table(spark, data_dir, "labels").where(~held_out))
    return with_toxicity(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", "predicted", "offending"
    )


def shard_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard and slot among eight equally weighted shards, and its shard after adding a ninth."""
    text_bytes = sanitize_text().cast("binary")
    docs = read_table(spark, data_dir).withColumns(
        {
            "size": length(text_bytes).cast("bigint") + 1,
            "text_crc32": F.crc32(text_bytes),
            "law": lit("key"),
        }
    )
    grown_shard = assign_shard(col("doc_id"), (*EIGHT_EQUAL_SHARDS, 1.0)).alias(
        "grown_shard"
    )
    return with_shards(docs).select(
        "doc_id", "size", "text_crc32", "law", "shard", "slot", grown_shard
    )


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's position in a data mixture with source weights capped at the average."""
    mixture = mix_sources(read_table(spark, data_dir))
    position_cols = ("source_offset", "block", "release", "deadline", "slot")
    return mixture.select(
        "doc_id", "source", "size", "target_share", *position_cols, "in_mixture"
    )


def token_file_index(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    tokenizer_file: str | None = None,
    eos_id: int = 2,
) -> DataFrame:
    """Write all token ids to a new directory and read back each document's start offset, length and checksum."""
    output_dir = target or str(new_scratch_dir(spark, "tokens"))
    write_tokens(
        read_table(spark, data_dir),
        output_dir,
        tokenizer_file or _tokenizer_path("word_bpe_49k.json"),
        eos_id,
    )

    @arrow_udf("bigint")
    def checksum(ids: pa.Array) -> pa.Array:
        ids_by_doc = split_segments(
            ids.values.to_numpy().astype("<i4", copy=False), ids.offsets.to_numpy()
        )
        return pa.array(map(crc32, ids_by_doc), pa.int64())

    return read_tokens(spark, output_dir).select(
        "doc_id", "start", "n_tokens", checksum("token_ids").alias("ids_crc32")
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score, holding out a third of labels for evaluation."""
    docs = read_table(spark, data_dir)
    held_out = in_fold(3, 1)
    model = train_quality(docs, read_table(spark, data_dir, "labels").where(~held_out))
    return with_quality(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", "predicted"
    )


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's spans of personal data, with the number and a digest of those that are certain."""
    docs = read_table(spark, data_dir)
    annotated_docs = with_personal_data(docs, train_span_classifier(docs))

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    return annotated_docs.select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in HIGH_CONFIDENCE_KINDS
        ),
        sha2(format_spans(filter_spans(*HIGH_CONFIDENCE_KINDS)), 256).alias(
            "base_sha256"
        ),
        format_spans(col("spans")).alias("spans"),
    )


def _tokenizer_path(name: str) -> str:
    if "TOKENIZER_DIR" not in os.environ:
        raise ValueError(
            f"Pass the tokenizer's file, or set TOKENIZER_DIR to the folder that holds {name}"
        )
    return os.path.join(os.environ["TOKENIZER_DIR"], name)
