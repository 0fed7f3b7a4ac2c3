"""Latent semantic analysis using TF-IDF and randomised SVD (Halko, Martinsson and Tropp, 2011).

The matrix `A` has one row per document or passage and is never materialised. Each task recomputes its rows from the
texts and multiplies them by a tall-skinny matrix, and Spark sums the partial products. Only fixed-size matrices,
terms by rank, are sent to tasks or collected to the driver.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import replace
from math import prod

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from touchline.llm.arrays import SparseMatrix
from touchline.llm.frames import iter_slices, sanitize_text

_OVERSAMPLING = 8
_VALUES_PER_ROW = 32


def term_counts(
    row_ids: np.ndarray, term_ids: np.ndarray, shape: tuple[int, int]
) -> SparseMatrix:
    """Build a sparse term-count matrix from the row id and term id of every occurrence."""
    cell_keys, counts = np.unique(row_ids << 32 | term_ids, return_counts=True)
    return SparseMatrix(
        cell_keys >> 32, cell_keys & 0xFFFFFFFF, counts.astype(np.float32), shape
    )


def document_frequencies(
    docs: DataFrame, count_terms: Callable[[pa.Array], SparseMatrix], num_terms: int
) -> tuple[np.ndarray, int]:
    """Return each term's document frequency and the total row count, over all rows produced by `count_terms`."""

    def compute_frequencies(texts: pa.Array) -> np.ndarray:
        counts = count_terms(texts)
        return np.append(
            np.bincount(counts.columns, minlength=num_terms), counts.shape[0]
        )

    totals = sum_over_texts(docs, compute_frequencies, (num_terms + 1,))
    return totals[:-1], int(totals[-1])


def inverse_document_frequencies(frequencies: np.ndarray, num_rows: int) -> np.ndarray:
    return np.log1p((num_rows + 1) / (frequencies + 1)).astype(np.float32)


def tf_idf(counts: SparseMatrix, idf: np.ndarray) -> SparseMatrix:
    """Compute TF-IDF weights with square-root term frequency scaling."""
    return replace(counts, values=np.sqrt(counts.values) * idf[counts.columns])


def normalize_rows(matrix: SparseMatrix) -> SparseMatrix:
    return replace(matrix, values=matrix.values / matrix.row_norms()[matrix.rows])


def gram_product(matrix: SparseMatrix, basis: np.ndarray) -> np.ndarray:
    """Compute `A'A @ basis` for a block of rows of `A`. Summing over all blocks gives the full product."""
    return matrix.transposed().times(matrix.times(basis))


def random_sketch(num_terms: int, rank: int, seed: int) -> np.ndarray:
    return np.random.default_rng(seed).standard_normal(
        (num_terms, min(num_terms, rank + _OVERSAMPLING)), np.float32
    )


def randomised_svd(
    apply_gram: Callable[[np.ndarray], np.ndarray],
    sketch: np.ndarray,
    rank: int,
    passes: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return up to `rank` leading right singular vectors of `A`, as columns, and their singular values.

    Runs `passes` power iterations, each refining `sketch` with one multiplication by `A'A`. The factors are recovered
    from the last product by a Nyström approximation, which avoids an extra pass over the data.
    """
    if rank < 1 or passes < 1:
        raise ValueError("rank and passes must be at least 1")
    for _ in range(passes):
        basis = np.linalg.qr(sketch)[0].astype(np.float32)
        sketch = apply_gram(basis)
    eigvals, eigvecs = np.linalg.eigh(basis.T @ sketch)
    above_tol = eigvals > 1e-6 * eigvals.max(initial=0)
    vectors, values, _ = np.linalg.svd(
        sketch @ (eigvecs[:, above_tol] / np.sqrt(eigvals[above_tol])),
        full_matrices=False,
    )
    return np.ascontiguousarray(vectors[:, :rank], np.float32), values[:rank]


def sum_over_texts(
    docs: DataFrame, func: Callable[[pa.Array], np.ndarray], shape: tuple[int, ...]
) -> np.ndarray:
    """Apply `func` to slices of the texts and sum the resulting arrays.

    Each task pre-aggregates locally and emits its partial sum as narrow rows, so the final aggregation is distributed.
    """
    size = prod(shape)
    padded_shape = (-(-size // _VALUES_PER_ROW), _VALUES_PER_ROW)
    value_cols = [f"number{i}" for i in range(_VALUES_PER_ROW)]

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(padded_shape, np.float32)
        for batch in batches:
            for chunk in iter_slices(batch["text"]):
                total.reshape(-1)[:size] += func(batch["text"][chunk]).reshape(-1)
        nonzero_rows = np.flatnonzero(total.any(axis=1))
        yield pa.record_batch(
            [nonzero_rows, *total[nonzero_rows].T], ["row", *value_cols]
        )

    schema = ", ".join(["row bigint", *(f"{name} float" for name in value_cols)])
    partial_sums = docs.select(sanitize_text().alias("text")).mapInArrow(
        sum_partition, schema
    )
    sums = partial_sums.groupBy("row").sum(*value_cols).toArrow()
    total = np.zeros(padded_shape)
    total[sums["row"].to_numpy()] = np.column_stack(
        [column.to_numpy() for column in sums.columns[1:]]
    )
    return total.reshape(-1)[:size].reshape(shape)
