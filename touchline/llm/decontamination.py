"""Detect benchmark contamination in a corpus, including paraphrased items, using latent semantic retrieval.

Documents and items are split into overlapping passages, ignoring case and punctuation. The corpus is scanned in three
passes, none of which shuffles it:

1. Compute each term's document frequency over passages.
2. Compute a randomised SVD of the combined TF-IDF matrix of corpus and benchmark passages.
3. Retrieve candidates by cosine similarity to the benchmark passages in the latent space. Verify each candidate by
   word-level longest common subsequence (LCS) and, if that is too short to be conclusive, by looking for the answer.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    concat,
    lit,
    octet_length,
    pmod,
    size,
    sort_array,
    xxhash64,
)

from touchline.llm import latent
from touchline.llm.arrays import (
    SparseMatrix,
    to_list_array,
    concat_ranges,
    split_segments,
)
from touchline.llm.frames import to_struct_array, apply_text_udf, sanitize_text
from touchline.llm.words import TokenizedTexts, tokenize_alphanumeric

PASSAGE_WORDS = 32
_STRIDE = PASSAGE_WORDS // 2
_NUM_FEATURES = 1 << 18
_MAX_SVD_TERMS = 1 << 15
_COSINES_AT_ONCE = 1 << 18
_VERIFY_BATCH_SIZE = 1 << 12
_CLOSING_WORDS = 4
_LEAKS_TYPE_TEMPLATE = "array<struct<overlap: double, item_id: {}, cosine: double, has_answer: boolean, start: bigint, end: bigint>>"


@dataclass(frozen=True)
class LeakRules:
    """Thresholds for flagging a document passage as a leak of a benchmark item's passage.

    A pair is a candidate if its cosine similarity is at least `min_cosine` times that of a verbatim copy. A candidate
    is a leak if it matches `min_quotation` consecutive words. Otherwise its shared words, in any order, must make up
    `min_coverage` of the item passage's IDF weight, and the LCS must cover `min_overlap` of that passage's words, or
    `min_overlap_with_answer` if the answer appears nearby. Items under `min_words` words are skipped as inconclusive.
    """

    min_cosine: float = 0.3
    min_quotation: int = 13
    min_coverage: float = 0.5
    min_overlap: float = 0.6
    min_overlap_with_answer: float = 0.3
    min_words: int = 5


def with_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    answer: str | None = None,
    rules: LeakRules = LeakRules(),
    rank: int = 120,
    block_bytes: int = 1 << 20,
    seed: int = 0,
) -> DataFrame:
    """Add `leaks`, the `benchmark` items (`item_id`, `text`) found in each document, and a `contaminated` flag.

    Each leak describes the best-matching passage for its item: word `overlap`, latent `cosine` similarity, whether the
    answer is nearby (`has_answer`), and `start` and `end` offsets in code points. Leaks are sorted descending by
    overlap, then item id; ties between passages go to the first. `answer` names the benchmark's answer column. If an
    item has no answer, its last few words are used instead.

    The benchmark is searched in blocks of about `block_bytes`, each with its own latent space and two corpus scans.
    Null and empty texts on either side never match. Items are deduplicated. An empty benchmark flags no documents.
    """
    answer_col = sanitize_text(answer or lit(None)).alias("answer")
    items = benchmark.select(
        "item_id", sanitize_text().alias("text"), answer_col
    ).distinct()
    total_bytes = (
        items.agg(F.sum(octet_length("text") + octet_length("answer"))).first()[0] or 0
    )
    num_blocks = -(-total_bytes // block_bytes)
    leaks_type = _LEAKS_TYPE_TEMPLATE.format(
        items.schema["item_id"].dataType.simpleString()
    )

    result = docs.withColumn("leaks", array().cast(leaks_type))
    idf_stats = _compute_idf_stats(docs) if num_blocks else None
    for block in range(num_blocks):
        block_items = items.where(
            pmod(xxhash64("item_id", "text"), lit(num_blocks)) == block
        ).toArrow()
        sorted_items = block_items.sort_by(
            [(name, "ascending") for name in block_items.column_names]
        )
        if index := _index(docs, sorted_items, idf_stats, rules, rank, seed):
            result = result.withColumn(
                "leaks", concat("leaks", apply_text_udf(index.search, leaks_type))
            )
    return result.withColumns(
        {"leaks": sort_array("leaks", asc=False), "contaminated": size("leaks") > 0}
    )


def lcs_lengths(match_masks: np.ndarray) -> np.ndarray:
    """Compute LCS lengths for a batch of pairs using a bit-parallel algorithm (Crochemore et al., 2001).

    Bit `j` of `match_masks[pair, i]` is set if word `i` of the first sequence equals word `j` of the second, which is
    limited to 32 words.
    """
    unmatched = np.full(len(match_masks), 0xFFFFFFFF, np.uint32)
    for mask in match_masks.T:
        unmatched = (unmatched + (unmatched & mask)) | (unmatched & ~mask)
    return np.bitwise_count(~unmatched)


@dataclass(frozen=True)
class _Passages:
    """Sliding windows over word hashes. Passage `i` is `hashes[starts[i]:ends[i]]` and belongs to text `text[i]`."""

    hashes: np.ndarray
    text: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    @classmethod
    def of(cls, tokens: TokenizedTexts, stride: int, min_words: int = 1) -> _Passages:
        """Create a passage every `stride` words. Each text's last passage is shifted back to keep it full length."""
        lengths = np.diff(tokens.bounds)
        max_offsets = np.maximum(lengths - PASSAGE_WORDS, 0)
        passage_counts = np.where(lengths >= min_words, 1 - (-max_offsets // stride), 0)
        text_idx = np.repeat(np.arange(len(lengths)), passage_counts)
        starts = tokens.bounds[text_idx] + np.minimum(
            concat_ranges(0, passage_counts) * stride, max_offsets[text_idx]
        )
        return cls(
            tokens.hashes(),
            text_idx,
            starts,
            np.minimum(starts + PASSAGE_WORDS, tokens.bounds[text_idx + 1]),
        )

    def term_counts(self) -> SparseMatrix:
        terms = _padded_windows(
            _term_index(self.hashes),
            self.starts,
            self.ends,
            PASSAGE_WORDS,
            _NUM_FEATURES,
        )
        terms.sort(axis=1)
        is_run_start = np.ones(terms.shape, bool)
        is_run_start[:, 1:] = terms[:, 1:] != terms[:, :-1]
        run_starts = np.flatnonzero(is_run_start)
        counts = np.diff(run_starts, append=terms.size).astype(np.float32)
        columns = terms.reshape(-1)[run_starts]
        is_term = columns < _NUM_FEATURES
        rows = run_starts[is_term] // PASSAGE_WORDS
        return SparseMatrix(
            rows,
            columns[is_term].astype(np.int64),
            counts[is_term],
            (len(terms), _NUM_FEATURES),
        )


@dataclass(frozen=True)
class _IdfStats:
    """The `idf` of each term and the L2 norm of a typical passage's TF-IDF vector."""

    idf: np.ndarray
    usual_norm: float


@dataclass(frozen=True)
class _Vocabulary:
    """Maps each benchmark term to a `column` below `width`. Other terms cannot add to similarity with the benchmark."""

    idf: np.ndarray
    column: np.ndarray
    width: int

    def rows(self, passages: _Passages) -> SparseMatrix:
        """Return TF-IDF rows, L2-normalised before out-of-vocabulary terms are dropped."""
        matrix = latent.tf_idf(passages.term_counts(), self.idf)
        columns = self.column[matrix.columns]
        in_vocab = np.flatnonzero(columns >= 0)
        rows = matrix.rows[in_vocab]
        values = matrix.values[in_vocab] / matrix.row_norms()[rows]
        return SparseMatrix(
            rows, columns[in_vocab], values, (matrix.shape[0], self.width)
        )


@dataclass(frozen=True)
class _BenchmarkIndex:
    """Search index for one benchmark block: its `passages`, their latent unit `vectors` and their cosine thresholds."""

    vocabulary: _Vocabulary
    axes: np.ndarray
    passages: _Passages
    vectors: np.ndarray
    least_cosines: np.ndarray
    item_ids: pa.Array
    item_lengths: np.ndarray
    answers: list[bytes]
    rules: LeakRules

    def search(self, texts: pa.Array) -> pa.ListArray:
        tokens = tokenize_alphanumeric(texts)
        passages = _Passages.of(tokens, _STRIDE)
        doc_passage_idx, item_passage_idx, cosine = self._candidates(
            self.vocabulary.rows(passages).times(self.axes)
        )
        doc_idx = passages.text[doc_passage_idx]
        item_idx = self.passages.text[item_passage_idx]
        starts = np.maximum(
            passages.starts[doc_passage_idx] - _STRIDE, tokens.bounds[doc_idx]
        )
        ends = np.minimum(
            passages.ends[doc_passage_idx] + _STRIDE, tokens.bounds[doc_idx + 1]
        )
        overlap, coverage, ngram_match = self._compare(
            passages.hashes, starts, ends, item_passage_idx
        )

        is_plausible = (coverage >= self.rules.min_coverage) & (
            overlap >= self.rules.min_overlap_with_answer
        )
        has_answer = np.zeros(len(doc_passage_idx), bool)
        for i in np.flatnonzero(is_plausible | (ngram_match > 0)):
            margin, (doc_start, doc_end) = (
                self.item_lengths[item_idx[i]] + _STRIDE,
                tokens.bounds[doc_idx[i] : doc_idx[i] + 2],
            )
            context = passages.hashes[
                max(starts[i] - margin, doc_start) : min(ends[i] + margin, doc_end)
            ]
            has_answer[i] = self.answers[item_idx[i]] in context.tobytes()

        leaks = np.flatnonzero(
            (ngram_match > 0)
            | is_plausible & (has_answer | (overlap >= self.rules.min_overlap))
        )
        leaks = leaks[np.lexsort((-cosine[leaks].round(4), -overlap[leaks]))]
        best = leaks[
            np.unique(doc_idx[leaks] << 32 | item_idx[leaks], return_index=True)[1]
        ]
        start, end = tokens.code_point_spans(starts[best], ends[best] - 1)
        leak_structs = to_struct_array(
            overlap=overlap[best],
            item_id=self.item_ids.take(item_idx[best]),
            cosine=cosine[best].round(4),
            has_answer=has_answer[best],
            start=start,
            end=end,
        )
        return to_list_array(
            leak_structs, np.searchsorted(doc_idx[best], np.arange(len(texts) + 1))
        )

    def _candidates(
        self, vectors: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the document passage index, item passage index and cosine of each pair that meets the threshold."""
        flat_indices = [np.empty(0, np.int64)]
        scores = [np.empty(0)]
        batch_size = max(64, _COSINES_AT_ONCE // len(self.vectors))
        for start in range(0, len(vectors), batch_size):
            cosines = vectors[start : start + batch_size] @ self.vectors.T
            hits = np.flatnonzero(cosines >= self.least_cosines)
            flat_indices.append(hits + start * len(self.vectors))
            scores.append(cosines.reshape(-1)[hits])
        return *np.divmod(
            np.concatenate(flat_indices), len(self.vectors)
        ), np.concatenate(scores)

    def _compare(
        self,
        hashes: np.ndarray,
        starts: np.ndarray,
        ends: np.ndarray,
        item_passage_idx: np.ndarray,
    ) -> np.ndarray:
        """Score each document span against its item passage: overlap, coverage and a 0/1 exact n-gram match flag."""
        scores = np.zeros((3, len(item_passage_idx)))
        for start in range(0, len(item_passage_idx), _VERIFY_BATCH_SIZE):
            batch = slice(start, start + _VERIFY_BATCH_SIZE)
            item_starts = self.passages.starts[item_passage_idx[batch]]
            item_ends = self.passages.ends[item_passage_idx[batch]]
            item_hashes = _padded_windows(
                self.passages.hashes, item_starts, item_ends, PASSAGE_WORDS, 0
            )
            doc_hashes = _padded_windows(
                hashes, starts[batch], ends[batch], PASSAGE_WORDS + 2 * _STRIDE, 1
            )
            is_match = doc_hashes[:, :, None] == item_hashes[:, None, :]
            match_masks = (
                np.packbits(is_match, bitorder="little")
                .view("<u4")
                .reshape(doc_hashes.shape)
            )
            is_present = (
                np.bitwise_or.reduce(match_masks, axis=1)[:, None]
                >> np.arange(PASSAGE_WORDS)
                & 1
            )
            weights = self.vocabulary.idf[_term_index(item_hashes)] * (item_hashes != 0)
            scores[0, batch] = lcs_lengths(match_masks) / (item_ends - item_starts)
            scores[1, batch] = (weights * is_present).sum(axis=1) / weights.sum(axis=1)
            for _ in range(self.rules.min_quotation - 1):
                match_masks = match_masks[:, :-1] << 1 & match_masks[:, 1:]
            scores[2, batch] = match_masks.any(axis=1)
        return scores


def _compute_idf_stats(docs: DataFrame) -> _IdfStats:
    frequencies, num_passages = latent.document_frequencies(
        docs, lambda texts: _split_into_passages(texts).term_counts(), _NUM_FEATURES
    )
    idf = latent.inverse_document_frequencies(frequencies, num_passages)
    return _IdfStats(
        idf,
        float(np.sqrt(PASSAGE_WORDS * np.average(idf**2, weights=frequencies + 1e-12))),
    )


def _index(
    docs: DataFrame,
    items: pa.Table,
    idf_stats: _IdfStats,
    rules: LeakRules,
    rank: int,
    seed: int,
) -> _BenchmarkIndex | None:
    """Index `items` in a latent space fitted to them and the corpus. Return None if all items are too short."""
    tokens = tokenize_alphanumeric(items["text"].combine_chunks())
    passages = _Passages.of(tokens, _STRIDE, max(1, rules.min_words))
    if not len(passages.text):
        return None
    terms = np.unique(_term_index(passages.hashes))
    term_to_column = np.full(_NUM_FEATURES, -1, np.int16)
    term_to_column[terms] = np.arange(len(terms)) % _MAX_SVD_TERMS
    vocabulary = _Vocabulary(
        idf_stats.idf, term_to_column, min(len(terms), _MAX_SVD_TERMS)
    )
    item_matrix = vocabulary.rows(passages)

    def multiply_by_gram(basis: np.ndarray) -> np.ndarray:
        """Multiply `basis` by the Gram matrix, weighting corpus and benchmark equally regardless of passage count.

        The last element of the corpus aggregate holds its passage count.
        """

        def compute_partial_product(texts: pa.Array) -> np.ndarray:
            doc_passages = _split_into_passages(texts)
            return np.append(
                latent.gram_product(vocabulary.rows(doc_passages), basis),
                np.float32(len(doc_passages.text)),
            )

        corpus_sum = latent.sum_over_texts(
            docs, compute_partial_product, (basis.size + 1,)
        )
        return (
            corpus_sum[:-1].reshape(basis.shape) / max(corpus_sum[-1], 1)
            + latent.gram_product(item_matrix, basis) / item_matrix.shape[0]
        )

    sketch = latent.gram_product(
        item_matrix,
        latent.random_sketch(vocabulary.width, min(rank, item_matrix.shape[0]), seed),
    )
    components, _ = latent.randomised_svd(multiply_by_gram, sketch, rank, passes=1)
    vectors = item_matrix.times(components)
    norms = np.maximum(np.linalg.norm(vectors, axis=1), 1e-6)
    # A verbatim copy scores below 1 if the projection is lossy or a short passage is diluted by surrounding words.
    verbatim_cosines = norms * np.minimum(
        latent.tf_idf(passages.term_counts(), idf_stats.idf).row_norms()
        / idf_stats.usual_norm,
        1,
    )

    answer_tokens = tokenize_alphanumeric(items["answer"].combine_chunks())
    answers = [
        (answer if len(answer) else item[-_CLOSING_WORDS:]).tobytes()
        for answer, item in zip(
            split_segments(answer_tokens.hashes(), answer_tokens.bounds),
            split_segments(passages.hashes, tokens.bounds),
        )
    ]
    return _BenchmarkIndex(
        vocabulary,
        components,
        passages,
        vectors=vectors / norms[:, None],
        least_cosines=(rules.min_cosine * verbatim_cosines).astype(np.float32),
        item_ids=items["item_id"].combine_chunks(),
        item_lengths=np.diff(tokens.bounds) + np.diff(answer_tokens.bounds),
        answers=answers,
        rules=rules,
    )


def _split_into_passages(texts: pa.Array) -> _Passages:
    """Split texts into passages that cover every word with minimal overlap."""
    return _Passages.of(tokenize_alphanumeric(texts), PASSAGE_WORDS)


def _term_index(hashes: np.ndarray) -> np.ndarray:
    return hashes.astype(np.int32) & _NUM_FEATURES - 1


def _padded_windows(
    values: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
    width: int,
    fill_value: int,
) -> np.ndarray:
    """Return each slice `values[start:end]` as a row, padded to `width` with `fill_value`."""
    padded = np.append(values, np.zeros(width, values.dtype))
    rows = np.lib.stride_tricks.sliding_window_view(padded, width)[starts]
    short_idx = np.flatnonzero(ends - starts < width)
    rows[short_idx] = np.where(
        np.arange(width) < (ends - starts)[short_idx, None], rows[short_idx], fill_value
    )
    return rows
