import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from touchline.llm import latent
from touchline.llm.arrays import SparseMatrix, chunks, split_segments
from touchline.llm.words import tokenize_alphanumeric, tokenize_whitespace


def written(tokens):
    return [
        tokens.buffer[start:end].decode()
        for start, end in zip(tokens.starts, tokens.ends)
    ]


def sparse(dense):
    rows, columns = np.nonzero(dense)
    return SparseMatrix(rows, columns, dense[rows, columns], dense.shape)


@settings(database=None, deadline=None)
@given(st.lists(st.text("aaaab\0é\U0001f3c6  \t\n"), min_size=1))
def test_whitespace_tokens_match_regex_and_hash_without_collisions(texts):
    tokens = tokenize_whitespace(pa.array(["skipped", *texts])[1:])
    assert split_segments(written(tokens), tokens.bounds) == [
        re.findall("[^ \t\n]+", text) for text in texts
    ]
    assert (
        len(set(written(tokens)))
        == len(set(tokens.hashes()))
        == len(set(zip(written(tokens), tokens.hashes())))
    )


def test_alphanumeric_tokenizer_lowercases_strips_punctuation_and_keeps_offsets():
    tokens = tokenize_alphanumeric(pa.array(["é", "«Ça VA?» — l’été_2"]))
    assert written(tokens) == ["é", "ça", "va", "l", "été", "2"]
    assert np.array_equal(
        tokens.code_point_spans(np.array([1, 4]), np.array([2, 4])), [[1, 13], [6, 16]]
    )


def test_oversized_item_gets_its_own_chunk():
    assert [chunk.stop for chunk in chunks(np.array([2, 3, 9, 0, 5, 1]), 5)] == [
        2,
        3,
        5,
        6,
    ]


def test_sparse_gram_product_matches_dense():
    rng = np.random.default_rng(1)
    matrix = (
        rng.random((300, 200))
        * (rng.random((300, 200)) < np.linspace(0, 1, 300)[:, None])
    ).astype(np.float32)
    vectors = rng.random((200, 7), np.float32)
    assert np.allclose(
        latent.gram_product(sparse(matrix), vectors),
        matrix.T @ matrix @ vectors,
        rtol=1e-4,
    )


def test_randomised_svd_finds_the_leading_singular_vectors():
    rng = np.random.default_rng(2)
    matrix = (
        rng.normal(size=(400, 60)) * 0.7 ** np.arange(60) @ rng.normal(size=(60, 150))
    ).astype(np.float32)
    sketch = latent.random_sketch(150, 5, seed=0)
    components, singular_values = latent.randomised_svd(
        lambda vectors: latent.gram_product(sparse(matrix), vectors),
        sketch,
        5,
        passes=2,
    )
    _, expected_values, expected_vectors = np.linalg.svd(matrix)
    assert np.allclose(singular_values, expected_values[:5], rtol=1e-3)
    assert np.allclose(np.abs(expected_vectors[:5] @ components), np.eye(5), atol=0.01)
