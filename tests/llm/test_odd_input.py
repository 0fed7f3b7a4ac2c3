"""Test every operator on nulls, empty and long texts, duplicate rows, conflicting column names and empty tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.llm.support import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_ROWS,
    benchmark,
    documents,
    labels,
    random_text,
    with_conflicting_columns,
)
from tests.support import values
from touchline.llm.decontamination import with_leaks
from touchline.llm.edit_join import edit_classes
from touchline.llm.fingerprints import BANDS, with_fingerprints
from touchline.llm.jaccard_join import jaccard_classes
from touchline.llm.mixing import mix_sources
from touchline.llm.personal_data import train_span_classifier, with_personal_data
from touchline.llm.quality import train_quality, with_quality
from touchline.llm.sharding import with_shards
from touchline.llm.token_counts import with_token_counts
from touchline.llm.token_files import read_tokens, write_tokens
from touchline.llm.toxicity import train_toxicity, with_toxicity
from touchline.sources.scratch import new_scratch_dir

EDGE_CASE_LABELS = [
    (1, 1),
    (2, 0),
    (4, 1),
    (4, 0),
    (7, 0),
    (7, 5),
    (3, None),
    (None, 1),
    (99, 1),
]

# Each operator's output columns, and the expected value of the first column for null or empty text.
RESULTS = {
    "fingerprints": (["fingerprint"], [0] * BANDS),
    "edit classes": (["class_id"], 1),
    "leaks": (["contaminated", "leaks"], False),
    "jaccard classes": (["n_links", "n_shingles", "component_id"], 0),
    "token counts": (["n_tokens"], 0),
    "toxicity": (["score", "predicted", "offending"], 0),
    "shards": (["shard", "slot"], None),
    "mixture": (["size", "epoch", "block", "slot", "in_mixture", "source_offset"], 1),
    "token files": (["token_ids", "start", "n_tokens"], [2]),
    "quality": (["score", "predicted"], 0),
    "personal data": (["spans"], []),
}


@pytest.fixture(scope="module")
def results(spark, tokenizer_dir):
    def round_trip_tokens(docs):
        output_dir = str(new_scratch_dir(spark, "tokens"))
        write_tokens(
            docs, output_dir, str(tokenizer_dir / "word_bpe_49k.json"), end_id=2
        )
        return read_tokens(spark, output_dir)

    operators = {
        "fingerprints": with_fingerprints,
        "edit classes": edit_classes,
        "leaks": lambda docs: with_leaks(
            docs,
            benchmark(spark, [None, "", random_text(5), (None, random_text(4), None)]),
        ),
        "jaccard classes": jaccard_classes,
        "token counts": lambda docs: with_token_counts(
            docs, str(tokenizer_dir / "piece_bpe_32k.model")
        ),
        "toxicity": lambda docs: with_toxicity(
            docs, train_toxicity(docs, labels(spark, "toxic", EDGE_CASE_LABELS))
        ),
        "shards": with_shards,
        "mixture": mix_sources,
        "token files": round_trip_tokens,
        "quality": lambda docs: with_quality(
            docs, train_quality(docs, labels(spark, "quality", EDGE_CASE_LABELS))
        ),
        "personal data": lambda docs: with_personal_data(
            docs, train_span_classifier(docs)
        ),
    }
    edge_case_df = documents(spark, EDGE_CASE_ROWS).coalesce(2)
    tables = {
        "odd": edge_case_df,
        "clashing": with_conflicting_columns(edge_case_df),
        "empty": documents(spark, []),
    }
    with ThreadPoolExecutor(max_workers=6) as pool:
        return {
            (name, table): pool.submit(
                lambda operator, docs: operator(docs).toArrow(), operator, docs
            )
            for name, operator in operators.items()
            for table, docs in tables.items()
        }


@pytest.mark.parametrize("name", RESULTS)
def test_returns_result_for_every_row_and_treats_null_as_empty(results, name):
    rows, (columns, expected_for_empty) = (
        results[name, "odd"].result().to_pylist(),
        RESULTS[name],
    )
    assert values(rows, "doc_id") == sorted(
        [row[:1] for row in EDGE_CASE_ROWS], key=repr
    )
    assert all(row[columns[0]] is not None for row in rows)
    if expected_for_empty is not None:
        assert [row[columns[0]] for row in rows if row["doc_id"] in (1, 2)] == [
            expected_for_empty
        ] * 2


@pytest.mark.parametrize("name", RESULTS)
def test_overwrites_output_columns_and_preserves_other_columns(results, name):
    baseline, actual = (results[name, table].result() for table in ("odd", "clashing"))
    assert values(actual.to_pylist(), *baseline.column_names) == values(
        baseline.to_pylist(), *baseline.column_names
    )
    if "text" in baseline.column_names:
        passthrough_columns = [
            column
            for column in CONFLICTING_COLUMNS
            if column.lower() not in RESULTS[name][0]
        ]
        assert set(values(actual.to_pylist(), *passthrough_columns)) == {
            ("theirs",) * len(passthrough_columns)
        }


@pytest.mark.parametrize("name", RESULTS)
def test_empty_input_returns_empty_output(results, name):
    empty = results[name, "empty"].result()
    assert (
        empty.num_rows == 0
        and empty.column_names == results[name, "odd"].result().column_names
    )


def test_duplicate_texts_are_linked_regardless_of_doc_id(results):
    rows = [
        row
        for row in results["jaccard classes", "odd"].result().to_pylist()
        if row["doc_id"] in (4, None)
    ]
    linked = values(rows, "doc_id", "component_id", "n_links")
    assert linked == [(4, 4, 0), (4, 4, 2), (4, 4, 2), (None, 4, 2), (None, None, 0)]
