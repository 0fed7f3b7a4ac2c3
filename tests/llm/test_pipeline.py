from collections import Counter

import pytest

import corpus_pipeline
from tests.llm.support import (
    INSULTS,
    EDGE_CASE_ROWS,
    benchmark,
    documents,
    labels,
    random_text,
    perturb_text,
    with_conflicting_columns,
)
from tests.support import collect_rows
from touchline.sources.scratch import materialize

BENCHMARK_ITEM = random_text("item", 30)
CLEAN_DOCS = [
    (n, random_text(n, 300), "hot" if n % 2 else f"small {n % 3}")
    for n in range(100, 700)
]
TOXIC_DOCS = [
    (n, f"{random_text(n)} {INSULTS[n % 3]} {random_text(n + 5000)}", "hot")
    for n in range(1000, 1060)
]
NEAR_DUPLICATE_DOCS = [
    (2000 + n, perturb_text(CLEAN_DOCS[n][1], n % 3, n), "hot") for n in range(30)
]
CONTAMINATED_DOCS = [
    (n, f"{random_text(n)} {BENCHMARK_ITEM} {random_text(n + 5000)}", "hot")
    for n in range(3000, 3005)
]


@pytest.fixture
def folder(spark, tmp_path):
    label_rows = [(row[0], 0) for row in CLEAN_DOCS[::2]] + [
        (row[0], 1) for row in TOXIC_DOCS[::2]
    ]
    labels(spark, "toxic", label_rows).write.parquet(f"{tmp_path}/labels.parquet")
    benchmark(spark, [BENCHMARK_ITEM]).write.parquet(f"{tmp_path}/benchmark.parquet")
    return str(tmp_path)


def test_each_stage_drops_expected_rows_and_preserves_the_rest(spark, folder):
    expected = Counter(
        CLEAN_DOCS
        + TOXIC_DOCS
        + NEAR_DUPLICATE_DOCS
        + CONTAMINATED_DOCS
        + EDGE_CASE_ROWS
    )
    input_df = docs = materialize(
        with_conflicting_columns(documents(spark, list(expected.elements())))
    )
    dropped = {
        "toxicity": TOXIC_DOCS,
        "near_duplicates": [*NEAR_DUPLICATE_DOCS, EDGE_CASE_ROWS[4], EDGE_CASE_ROWS[6]],
        "decontamination": CONTAMINATED_DOCS,
    }
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = materialize(stage(spark, docs, folder))
        rows = [tuple(row.values()) for row in collect_rows(docs)]
        assert docs.dtypes == input_df.dtypes and {
            value for row in rows for value in row[3:]
        } == {"theirs"}
        actual, expected = Counter(row[:3] for row in rows), expected - Counter(
            dropped.get(name)
        )
        assert actual == expected if name in dropped else actual < expected

    source_counts = Counter(source for _, _, source in actual)
    assert source_counts["hot"] < 120 and all(
        source_counts[f"small {i}"] > 80 for i in range(3)
    )
    sharded = collect_rows(
        corpus_pipeline.shard(spark, docs, folder).orderBy("shard", "slot")
    )
    assert (
        Counter((row["doc_id"], row["text"], row["source"]) for row in sharded)
        == actual
    )
    mixed_order = [
        row["doc_id"]
        for row in collect_rows(
            docs.orderBy("_metadata.file_name", "_metadata.row_index")
        )
    ]
    first_shard = [row["doc_id"] for row in sharded if row["shard"] == 0]
    assert first_shard == [doc_id for doc_id in mixed_order if doc_id in first_shard]


def test_pipeline_handles_empty_corpus(spark, folder):
    documents(spark, []).write.parquet(f"{folder}/documents.parquet")
    result = corpus_pipeline.run(spark, folder)
    assert result.isEmpty() and result.columns == [
        "doc_id",
        "text",
        "source",
        "shard",
        "slot",
    ]
