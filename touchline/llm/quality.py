"""Document quality scoring with a k-nearest-neighbours (kNN) classifier in a latent semantic analysis (LSA) space.

A document's terms are its words and their style features: case, punctuation, length and repetition. IDF weights and
the latent space are fitted on the whole corpus. A bounded sample of labelled vectors is broadcast, and each task
multiplies batches of its document vectors by all of them. The search is exact, and the corpus is never shuffled.
"""

from __future__ import annotations

from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase, digits

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from touchline.llm import latent
from touchline.llm.arrays import SparseMatrix, to_list_array, mix64, segment_ids
from touchline.llm.frames import to_struct_array, apply_text_udf, with_struct_fields
from touchline.llm.labels import stratified_sample
from touchline.llm.words import tokenize_whitespace
from touchline.sources.scratch import ScratchSpace

_WORD_TERMS = 1 << 13
_STYLE_TERMS = 1 << 11
_TERMS = _WORD_TERMS + _STYLE_TERMS
_COSINES_AT_ONCE = 1 << 20
# Map lowercase letters and non-ASCII bytes to "a", uppercase letters to "A" and digits to "0". Keep punctuation as is.
_CHARACTER_CLASSES = bytes.maketrans(
    (ascii_lowercase + ascii_uppercase + digits).encode() + bytes(range(128, 256)),
    b"a" * 26 + b"A" * 26 + b"0" * 10 + b"a" * 128,
)


@dataclass(frozen=True)
class DocumentSpace:
    idf: np.ndarray
    axes: np.ndarray

    def embed(self, texts: pa.Array) -> np.ndarray:
        """Return an L2-normalised embedding for each text, or a zero vector if it has no words."""
        vectors = latent.tf_idf(_count_terms(texts), self.idf).times(self.axes)
        return vectors / np.maximum(
            np.linalg.norm(vectors, axis=1, keepdims=True), 1e-12
        )


@dataclass(frozen=True)
class QualityModel:
    """A kNN classifier over labelled `vectors`. `weights` correct for unequal sampling rates between classes."""

    space: DocumentSpace
    vectors: np.ndarray
    labels: np.ndarray
    weights: np.ndarray

    def vote(
        self, vectors: np.ndarray, neighbours: int, sharpness: float
    ) -> np.ndarray:
        scores = np.full(
            len(vectors),
            np.average(self.labels, weights=self.weights) if len(self.labels) else 0.5,
        )
        if not len(self.labels):
            return scores
        batch_size = max(1, _COSINES_AT_ONCE // len(self.labels))
        kth_idx = max(0, len(self.labels) - neighbours)
        for start in range(0, len(vectors), batch_size):
            cosines = vectors[start : start + batch_size] @ self.vectors.T
            cutoffs = np.maximum(
                np.partition(cosines, kth_idx, axis=1)[:, [kth_idx]], 1e-6
            )
            row, neighbour = np.divmod(
                np.flatnonzero(cosines >= cutoffs), len(self.labels)
            )
            votes = (
                self.weights[neighbour]
                * cosines[row, neighbour].astype(float) ** sharpness
            )
            total_votes = np.bincount(row, votes, len(cosines))
            positive_votes = np.bincount(
                row, votes * self.labels[neighbour], len(cosines)
            )
            np.divide(
                positive_votes,
                total_votes,
                out=scores[start : start + batch_size],
                where=total_votes > 0,
            )
        return scores


def with_quality(
    docs: DataFrame, model: QualityModel, neighbours: int = 15, sharpness: float = 8.0
) -> DataFrame:
    """Add `score`, the weighted share of neighbour votes for label 1, and `predicted`, which is 1 if `score` >= 0.5.

    Votes are weighted by cosine similarity raised to the power `sharpness`. Ties with the k-th neighbour are included.
    Null texts and texts without words score 0. A text with no similar labelled document gets the prior for label 1,
    or 0.5 if there are no labelled documents.
    """
    if neighbours < 1:
        raise ValueError("neighbours must be at least 1")
    space = model.space
    training_data = docs.sparkSession.sparkContext.broadcast(
        (model.vectors, model.labels, model.weights)
    )

    def score_batch(texts: pa.Array) -> pa.StructArray:
        vectors = space.embed(texts)
        scores = QualityModel(space, *training_data.value).vote(
            vectors, neighbours, sharpness
        ) * vectors.any(axis=1)
        return to_struct_array(score=scores, predicted=(scores >= 0.5).astype(np.int32))

    return with_struct_fields(
        docs, apply_text_udf(score_batch, "score double, predicted int")
    )


def train_quality(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    rows_per_class: int = 5000,
    rank: int = 32,
    seed: int = 0,
) -> QualityModel:
    """Fit a `rank`-dimensional LSA space on all documents and embed up to `rows_per_class` examples per class."""
    space = fit_space(docs, rank, seed)
    n_dims = space.axes.shape[1]

    def embed(texts: pa.Array) -> pa.ListArray:
        return to_list_array(
            space.embed(texts).reshape(-1), np.arange(len(texts) + 1) * n_dims
        )

    with ScratchSpace(docs.sparkSession) as scratch:
        sample = stratified_sample(docs, labels, label_col, rows_per_class, scratch)
        embedded = (
            sample.withColumn("vector", apply_text_udf(embed, "array<float>"))
            .drop("text")
            .toArrow()
            .sort_by("draw")
        )
    vectors = (
        embedded["vector"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(len(embedded), n_dims)
    )
    return QualityModel(
        space, vectors, embedded["label"].to_numpy(), embedded["weight"].to_numpy()
    )


def fit_space(
    docs: DataFrame, rank: int, seed: int = 0, passes: int = 2
) -> DocumentSpace:
    idf = latent.inverse_document_frequencies(
        *latent.document_frequencies(docs, _count_terms, _TERMS)
    )

    def multiply_by_gram(sketch: np.ndarray) -> np.ndarray:
        def multiply_batch(texts: pa.Array) -> np.ndarray:
            return latent.gram_product(
                latent.normalize_rows(latent.tf_idf(_count_terms(texts), idf)), sketch
            )

        return latent.sum_over_texts(docs, multiply_batch, sketch.shape)

    components, _ = latent.randomised_svd(
        multiply_by_gram, latent.random_sketch(_TERMS, rank, seed), rank, passes
    )
    return DocumentSpace(idf, components)


def _count_terms(texts: pa.Array) -> SparseMatrix:
    """Count hashed terms per text. Each word contributes one word term and one style term."""
    words = tokenize_whitespace(texts)
    hashes = words.hashes()
    text_idx = segment_ids(words.bounds)
    char_classes = np.frombuffer(words.buffer.translate(_CHARACTER_CLASSES), np.uint8)
    is_repeat = (hashes == np.append(np.uint64(0), hashes)[:-1]) & (
        np.diff(text_idx, prepend=-1) == 0
    )
    style_features = (
        char_classes[words.starts],
        char_classes[words.ends - 1],
        is_repeat,
        words.lengths > 3,
    )
    style_hashes = mix64(np.stack(style_features, axis=1).view(np.uint32)[:, 0])
    terms = np.concatenate(
        [hashes % _WORD_TERMS, _WORD_TERMS + style_hashes % _STYLE_TERMS]
    ).view(np.int64)
    return latent.term_counts(np.tile(text_idx, 2), terms, (len(texts), _TERMS))
