import random

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from tests.llm.support import documents, collect_sorted_by_id, random_text, perturb_text
from touchline.llm import fingerprints
from touchline.llm.edit_join import bounded_distance, edit_classes
from touchline.llm.fingerprints import (
    as_hex,
    embed,
    fingerprint,
    fingerprint_similarity,
    count_shared_bands,
)


def mistyped(text, n_edits, seed):
    """Corrupt `text` with random character insertions, deletions and substitutions."""
    rng = random.Random(seed)
    for _ in range(n_edits):
        position, (n_deleted, inserted) = rng.randrange(len(text)), rng.choice(
            [(0, "#"), (1, ""), (1, "#")]
        )
        text = text[:position] + inserted + text[position + n_deleted :]
    return text


def hex_fingerprints(texts):
    return [
        "".join(f"{band % 2**64:016x}" for band in bands)
        for bands in embed(pa.array(texts)).to_pylist()
    ]


def agreement(a, b):
    return sum(x == y for x, y in zip(a, b)) / len(a)


def reference_fingerprint(text):
    samples = np.zeros((8, 32), int)
    for walk in range(8):
        position = step = 0
        while position < len(text):
            if step % 256 == 0:
                advance_bits, samplers_by_step = fingerprints._shared_randomness(
                    step, seed=0
                )
            symbol = ord(text[position]) % 251
            for sampled_walk, sample_index, digit_by_symbol in samplers_by_step.get(
                step % 256, ()
            ):
                if sampled_walk == walk:
                    samples[walk, sample_index] = digit_by_symbol[symbol]
            position += int(advance_bits[step % 256, symbol]) >> walk & 1
            step += 1
    return "".join(f"{digit:x}" for digit in samples.flat)


def levenshtein(a, b):
    row = list(range(len(b) + 1))
    for x in a:
        prev_row, row = row, [row[0] + 1]
        for j, y in enumerate(b):
            row.append(min(row[-1] + 1, prev_row[j + 1] + 1, prev_row[j] + (x != y)))
    return row[-1]


def test_vectorised_fingerprints_match_scalar_reference():
    texts = [random_text(1, 90), "", "a", "世界\U0001f3c6ÿ", random_text(2, 9)]
    assert hex_fingerprints(texts) == [reference_fingerprint(text) for text in texts]


def test_similarity_decreases_with_edit_count():
    texts = [random_text(seed, 200) for seed in range(30)]
    variants = [
        [mistyped(text, n_edits, text) for text in texts]
        for n_edits in (0, 1, 4, 16, 64)
    ] + [texts[::-1]]
    mean_similarities = [
        np.mean([*map(agreement, hex_fingerprints(texts), hex_fingerprints(batch))])
        for batch in variants
    ]
    assert mean_similarities == sorted(mean_similarities, reverse=True)
    assert (
        mean_similarities[0] == 1
        and mean_similarities[1] > 0.9
        and mean_similarities[-1] < 0.2
    )


def test_fingerprint_covers_end_of_long_text():
    text = random_text(1, 9000)
    prefix_length = 2 * len(text) // 3
    assert (
        0.6
        < agreement(
            *hex_fingerprints(
                [
                    text,
                    text[:prefix_length]
                    + random_text(2, 9000)[: len(text) - prefix_length],
                ]
            )
        )
        < 0.8
    )


def test_column_expressions_compare_fingerprints_by_digit_and_band(spark):
    texts = [random_text(1), mistyped(random_text(1), 2, seed=1)]
    pair_df = spark.range(1).select(
        *(fingerprint(lit(text)).alias(name) for name, text in zip("ab", texts))
    )
    a, b = hex_fingerprints(texts)
    n_shared_bands = sum(
        a[offset : offset + 16] == b[offset : offset + 16]
        for offset in range(0, len(a), 16)
    )
    result_df = pair_df.select(
        as_hex(pair_df.a),
        fingerprint_similarity(pair_df.a, pair_df.b),
        count_shared_bands(pair_df.a, pair_df.b),
    )
    assert tuple(result_df.first()) == (a, agreement(a, b), n_shared_bands)


@settings(database=None, deadline=None, max_examples=500)
@given(st.text("abé", max_size=14), st.text("abé", max_size=14), st.integers(0, 9))
def test_bounded_distance_matches_reference_levenshtein(a, b, limit):
    assert bounded_distance(a, b, limit) == (
        levenshtein(a, b) if levenshtein(a, b) <= limit else None
    )


def test_edit_classes_group_only_near_duplicates(spark):
    originals = [random_text(seed, 150) for seed in range(60)]
    near_duplicates = [
        mistyped(text, 1 + seed % 3, seed) for seed, text in enumerate(originals)
    ]
    large_cluster = [mistyped(originals[0], 1, seed) for seed in range(700)]
    chain = [originals[1] + "#" * 8, originals[1] + "#" * 16]
    edge_cases = [originals[2] + "#" * 12, "short", "shirt"]
    docs = documents(
        spark, originals + near_duplicates + large_cluster + chain + edge_cases
    )
    expected_ids = [*range(60), *range(60), *[0] * 700]
    assert collect_sorted_by_id(edit_classes(docs, percent=0), "class_id") == [
        *expected_ids,
        1,
        1,
        822,
        823,
        824,
    ]
    assert collect_sorted_by_id(edit_classes(docs), "class_id") == [
        *expected_ids,
        1,
        1,
        2,
        823,
        824,
    ]


def test_edit_distance_threshold_scales_with_text_length(spark):
    # The texts and their corrupted copies are synthetic test data.
    originals = [
        random_text(seed, n_words) for seed, n_words in enumerate([200, 1000, 8000] * 2)
    ]
    near_duplicates = [mistyped(text, len(text) // 40, 0) for text in originals[:3]]
    near_duplicates += [
        perturb_text(text, len(text) // 450, 0) for text in originals[3:]
    ]
    a, b, c = (random_text(seed, 400)[:1940] for seed in "abc")
    boundary_cases = [a, a + "#" * 60, b, b + "#" * 61, c, "#" * 59 + c[59:]]
    class_ids = collect_sorted_by_id(
        edit_classes(documents(spark, originals + near_duplicates + boundary_cases)),
        "class_id",
    )
    assert class_ids == [*range(6), *range(6), 12, 12, 14, 15, 16, 17]
