import random
import re
from fractions import Fraction
from functools import partial
from itertools import combinations

import numpy as np
import pytest

from tests.llm.support import (
    EDGE_CASE_ROWS,
    documents,
    random_text,
    perturb_text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, run_sql, settings, values
from touchline.llm import jaccard_join
from touchline.llm.jaccard_join import drop_near_duplicates, jaccard_classes
from touchline.llm.queries import near_duplicate_classes
from touchline.llm.shingle_sets import probe_inverted_index
from touchline.llm.tiles import search_lists
from touchline.sql_definitions import get_sql_definitions


def brute_force_jaccard_pairs(texts, shingle_size, threshold):
    tokenized = [re.findall(rb"[^ \t-\r]+", text.encode().lower()) for text in texts]
    shingle_sets = [
        {
            tuple(tokens[start : start + shingle_size])
            for start in range(max(len(tokens) - shingle_size + 1, bool(tokens)))
        }
        for tokens in tokenized
    ]
    link_counts, component_ids = [0] * len(shingle_sets), list(range(len(shingle_sets)))
    for (i, a), (j, b) in combinations(enumerate(shingle_sets), 2):
        if a and len(a & b) >= Fraction(str(threshold)) * len(a | b):
            link_counts[i], link_counts[j] = link_counts[i] + 1, link_counts[j] + 1
            min_id, max_id = sorted((component_ids[i], component_ids[j]))
            component_ids = [
                min_id if label == max_id else label for label in component_ids
            ]
    columns = {
        "doc_id": range(len(shingle_sets)),
        "n_shingles": map(len, shingle_sets),
        "component_id": component_ids,
        "n_links": link_counts,
    }
    return [dict(zip(columns, row)) for row in zip(*columns.values())]


def make_clustered_texts():
    """Generate near-duplicate clusters with and without their original, an edit chain, shared passages and short texts."""
    rng = random.Random(1)
    chain = [random_text(3, 120)]
    for step in range(25):
        chain.append(perturb_text(chain[-1], 1, step))
    return [
        *[random_text(1, 100)] * 3,
        *(
            perturb_text(random_text(1, 100), rng.randint(1, 4), seed)
            for seed in range(70)
        ),
        *(
            perturb_text(random_text(2, 150), rng.randint(1, 3), seed // 2)
            for seed in range(50)
        ),
        *(
            " ".join(random_text(1, 100).split()[:length])
            for length in range(60, 100, 3)
        ),
        *rng.sample(chain, len(chain)),
        *(
            f"{random_text(4, 70)}\n{random_text(seed, rng.randint(1, 25))}"
            for seed in range(10, 50)
        ),
        *(
            " ".join(rng.choices(["a", "A", "b", "É", "é\v"], k=rng.randint(0, 9)))
            for _ in range(60)
        ),
    ]


@pytest.mark.parametrize(("width", "threshold"), [(4, 0.85), (5, 0.8), (1, 1.0)])
def test_classes_and_link_counts_match_brute_force(spark, width, threshold):
    texts = make_clustered_texts()
    classes_df = jaccard_classes(documents(spark, texts), width, threshold)
    assert_same_rows(classes_df, brute_force_jaccard_pairs(texts, width, threshold))


def test_results_are_exact_with_small_tiles_small_batches_and_saturated_filters(
    spark, monkeypatch
):
    monkeypatch.setattr(
        jaccard_join, "search_lists", partial(search_lists, tile_entries=7)
    )
    monkeypatch.setattr(jaccard_join, "_PACK_WEIGHT", 1500)
    monkeypatch.setattr("touchline.llm.sieve._MAX_BLOCKS", 1)
    overrides = {
        "spark.sql.execution.arrow.maxRecordsPerBatch": 23,
        "spark.sql.autoBroadcastJoinThreshold": -1,
    }
    with settings(spark, overrides):
        classes_df = jaccard_classes(documents(spark, make_clustered_texts()), 2, 0.7)
    assert_same_rows(
        classes_df, brute_force_jaccard_pairs(make_clustered_texts(), 2, 0.7)
    )


def test_similarity_threshold_is_inclusive(spark):
    texts = [
        " ".join(f"{letter}{n}" for n in range(size + 3))
        for letter, size in zip("aabb", (20, 17, 20, 16))
    ]
    classes_df = jaccard_classes(documents(spark, texts), 4, 0.85)
    assert values(classes_df, "doc_id", "component_id") == [
        (0, 0),
        (1, 0),
        (2, 2),
        (3, 3),
    ]


def test_inverted_index_probe_returns_exactly_the_entries_within_size_bounds():
    list_ids, sizes, size_limits = np.random.default_rng(1).integers(
        1, [[6], [20], [25]], (3, 400)
    )
    probes = np.arange(0, 400, 2)
    indexed = np.arange(0, 400, 3)
    candidate_pairs = sorted(
        pair
        for batch in probe_inverted_index(list_ids, sizes, size_limits, probes, indexed)
        for pair in zip(*batch)
    )
    assert candidate_pairs == [
        (p, e)
        for p in probes
        for e in indexed
        if list_ids[p] == list_ids[e]
        and sizes[e] <= min(sizes[p], size_limits[p])
        and sizes[p] <= size_limits[e]
    ]


def test_near_duplicate_cluster_is_indexed_once(spark, monkeypatch):
    def search_with_size_check(entries_df, search_fn):
        assert entries_df.count() < 200
        return search_lists(entries_df, search_fn)

    monkeypatch.setattr(jaccard_join, "search_lists", search_with_size_check)
    near_duplicates = [
        perturb_text(random_text(1, 200), seed % 4, seed) for seed in range(3000)
    ]
    assert values(
        drop_near_duplicates(documents(spark, near_duplicates)), "doc_id"
    ) == [(0,)]


def test_dense_cluster_links_are_counted_without_pairwise_comparison(
    spark, monkeypatch
):
    monkeypatch.setattr(
        "touchline.llm.shingle_sets.derived_answers",
        lambda *_, **__: pytest.fail("compared"),
    )
    near_duplicates = [f"{random_text(1)} visit {i // 2}" for i in range(2000)]
    assert set(
        values(
            jaccard_classes(documents(spark, near_duplicates)),
            "component_id",
            "n_links",
        )
    ) == {(0, 1999)}


def test_deduplication_keeps_one_unmodified_row_per_class(spark):
    docs = with_conflicting_columns(
        documents(spark, [*EDGE_CASE_ROWS, (9, random_text(4) + " more", "c")])
    )
    expected_df = with_conflicting_columns(
        documents(spark, EDGE_CASE_ROWS[:4] + EDGE_CASE_ROWS[5:6] + EDGE_CASE_ROWS[7:])
    )
    assert_same_rows(drop_near_duplicates(docs), expected_df)


def test_query_matches_sql_definition(spark, sample_dir):
    create_view_sql = f"CREATE VIEW documents AS FROM '{sample_dir}/documents.parquet';"
    expected = run_sql(
        sample_dir, create_view_sql + get_sql_definitions()["near_duplicate_classes"]
    )
    assert_same_rows(near_duplicate_classes(spark, sample_dir), expected.to_pylist())
