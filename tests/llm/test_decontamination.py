import re

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from tests.llm.support import (
    benchmark,
    documents,
    collect_sorted_by_id,
    random_text,
    perturb_text,
    read_column_by_id,
)
from tests.support import index_by_key, executed_plan
from touchline.llm.decontamination import lcs_lengths, with_leaks
from touchline.llm.queries import benchmark_leaks

BENCHMARK_ITEMS = [random_text(f"item {i}", 12 + i % 50) for i in range(300)]


def leaked_item_ids(df):
    return [
        [leak["item_id"] for leak in leaks]
        for leaks in collect_sorted_by_id(df, "leaks")
    ]


@settings(database=None, deadline=None)
@given(st.text("abc", min_size=1, max_size=64), st.text("abc", max_size=32))
def test_lcs_length_matches_dynamic_programming_reference(a, b):
    row = [0] * (len(b) + 1)
    for x in a:
        prev_row, row = row, [0]
        for j, y in enumerate(b):
            row.append(max(row[-1], prev_row[j + 1], prev_row[j] + (x == y)))
    match_masks = [sum(1 << j for j, y in enumerate(b) if x == y) for x in a]
    assert lcs_lengths(np.array([match_masks], np.uint32)) == row[-1]


@pytest.mark.parametrize("block_bytes", [1 << 20, 40_000])
def test_detects_exact_and_perturbed_items_without_false_positives(spark, block_bytes):
    transforms = [
        str,
        str.upper,
        lambda text: text.replace(" ", ",\n"),
        lambda text: perturb_text(text, text.count(" ") // 5, seed=1),
    ]
    contaminated = [
        f"{random_text(n, n % 90)} {transforms[n % 4](item)} {random_text(-n - 1000, n % 70)}"
        for n, item in enumerate(BENCHMARK_ITEMS)
    ]
    clean = [random_text(seed, 400) for seed in range(2000, 2200)] + [
        " ".join(item.split()[:5]) for item in BENCHMARK_ITEMS[20:50]
    ]
    result_df = with_leaks(
        documents(spark, contaminated + clean),
        benchmark(spark, BENCHMARK_ITEMS),
        block_bytes=block_bytes,
    )
    assert leaked_item_ids(result_df) == [[item_id] for item_id in range(300)] + [
        []
    ] * len(clean)


def test_locates_leak_at_end_of_long_text_without_shuffle(spark):
    text = f"{random_text(1, 200_000)} {BENCHMARK_ITEMS[3]}"
    result_df = with_leaks(
        documents(spark, [text]),
        benchmark(
            spark,
            [*BENCHMARK_ITEMS[:9], (3, BENCHMARK_ITEMS[3], None), BENCHMARK_ITEMS[3]],
        ),
    )
    ((duplicate_leak, leak),) = collect_sorted_by_id(result_df, "leaks")
    assert (
        duplicate_leak["item_id"],
        leak["item_id"],
        leak["overlap"],
        leak["has_answer"],
    ) == (10, 3, 1.0, True)
    assert (
        BENCHMARK_ITEMS[3].rstrip(".") in text[leak["start"] : leak["end"]]
        and leak["end"] - leak["start"] < 600
    )
    assert "Exchange" not in executed_plan(result_df)


def test_detects_partially_quoted_items(spark):
    long_item_ids = [
        item_id for item_id, item in enumerate(BENCHMARK_ITEMS) if item.count(" ") > 45
    ]
    texts = [
        " ".join(
            [
                random_text(n, 40 + n),
                *BENCHMARK_ITEMS[n].split()[n % 20 :][:18],
                random_text(-n - 1000),
            ]
        )
        for n in long_item_ids
    ]
    assert leaked_item_ids(
        with_leaks(documents(spark, texts), benchmark(spark, BENCHMARK_ITEMS))
    ) == [[n] for n in long_item_ids]


def test_reordered_question_is_flagged_only_with_its_answer(spark):
    words = random_text("question", 30).split()
    reordered = " ".join(words[20:] + words[10:20] + words[:10])
    texts = [
        f"{reordered} It is Blue Whale.",
        f"{reordered} Who knows?",
        f"{random_text(1)} blue whale",
        *BENCHMARK_ITEMS,
    ]
    benchmark_df = benchmark(spark, [" ".join(words)]).withColumn(
        "solution", lit("blue whale")
    )
    assert leaked_item_ids(
        with_leaks(documents(spark, texts), benchmark_df, answer="solution")
    )[:4] == [[0], [], [], []]


@pytest.mark.parametrize("items", [[], [None, "", "?!", "too short"]])
def test_benchmark_without_usable_items_yields_no_leaks(spark, items):
    assert leaked_item_ids(
        with_leaks(documents(spark, ["too short", ""]), benchmark(spark, items))
    ) == [[], []]


def test_benchmark_leaks_query_matches_ngram_overlap(spark, sample_dir):
    def extract_ngrams(text):
        words = re.findall(r"[^\W_]+", text.lower())
        return set(zip(*(words[offset:] for offset in range(13))))

    benchmark_ngrams = set().union(
        *map(
            extract_ngrams,
            pq.read_table(f"{sample_dir}/benchmark.parquet")["text"].to_pylist(),
        )
    )
    expected = {
        doc_id: bool(extract_ngrams(text) & benchmark_ngrams)
        for doc_id, text in read_column_by_id(sample_dir, "documents", "text").items()
    }
    actual = index_by_key(benchmark_leaks(spark, sample_dir), "doc_id")
    assert (
        any(expected.values())
        and {doc_id: row["contaminated"] for doc_id, row in actual.items()} == expected
    )
