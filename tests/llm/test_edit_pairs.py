import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import documents, collect_sorted_by_id, random_text
from tests.llm.test_fingerprints import levenshtein, mistyped
from touchline.llm import edit_join
from touchline.llm.edit_pairs import pair_distances


@settings(database=None, deadline=None, max_examples=300)
@given(
    st.lists(st.text("abé\0", max_size=14), min_size=1, max_size=6), st.integers(0, 99)
)
def test_vectorised_distances_match_reference_levenshtein(texts, seed):
    left, right = np.indices((len(texts), len(texts))).reshape(2, -1)
    limits = np.random.default_rng(seed).integers(0, 16, len(left))
    expected = np.array([levenshtein(texts[i], texts[j]) for i, j in zip(left, right)])
    assert (
        pair_distances(pa.array(texts), left, right, limits).tolist()
        == np.where(expected <= limits, expected, -1).tolist()
    )


def test_long_texts_are_compared_without_truncation():
    text = random_text(1, 5000)
    texts = pa.array([text, text[:-1] + "#", "#" + text[:9000] + text[9001:] + "#"])
    assert pair_distances(
        texts, np.zeros(3, int), np.array([1, 2, 2]), np.array([9, 3, 2])
    ).tolist() == [1, 3, -1]


def test_loosely_similar_texts_are_not_shuffled_once_per_pair(spark, monkeypatch):
    # The text and its corrupted copies are synthetic test data.
    variants = [mistyped(random_text(1, 300), 45, seed) for seed in range(120)]
    row_counts, original_packs = [], edit_join._packs

    def spy_on_packs(*args):
        packed_dfs = original_packs(*args)
        row_counts.append([df.count() for df in packed_dfs])
        return packed_dfs

    monkeypatch.setattr(edit_join, "_packs", spy_on_packs)
    classes_df = edit_join.edit_classes(
        documents(spark, [*variants, variants[7] + "#"])
    )
    assert collect_sorted_by_id(classes_df, "class_id") == [*range(120), 7]
    n_pairs, n_texts = np.sum(row_counts, axis=0)
    assert n_texts < n_pairs
