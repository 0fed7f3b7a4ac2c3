"""Vectorized token counting for SentencePiece BPE vocabularies.

The distinct pre-tokens in a batch of texts are stored in one ragged array of symbols. Each step merges the leftmost
lowest-rank pair of every sequence at once and drops sequences with no merges left. The remaining symbols are the
tokens. Token id lists are never materialized.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from touchline.llm.arrays import lengths_to_bounds, chunks, find, segment_sums
from touchline.llm.frames import apply_text_udf
from touchline.llm.words import code_points, to_utf8_buffer

_SPACE_MARK = "▁"
# Symbol for out-of-vocabulary characters. It never merges, so it also serves as the sequence terminator.
_UNMERGEABLE_SYMBOL = 0
_NO_RANK = 1 << 30
_SYMBOLS_PER_BATCH = 1 << 17
_WINDOW = 256


def with_token_counts(docs: DataFrame, model_file: str) -> DataFrame:
    """Add `n_tokens`, the SentencePiece token count of the full text, excluding BOS and EOS tokens.

    Null and empty texts count as 0. Strings such as `<s>` are treated as plain text. Rows are counted independently,
    without a shuffle, and executors do not need access to `model_file`.
    """
    return docs.withColumn(
        "n_tokens",
        apply_text_udf(load_merges(model_file).count, "bigint", max_bytes=4 << 20),
    )


@dataclass(frozen=True)
class Merges:
    """Array-backed BPE merge table. `ranks` and `results` align with the sorted `pairs`, plus a final default entry.

    `neighbours` holds the character pairs that are adjacent in at least one piece. No merge spans any other pair.
    """

    symbol_by_code_point: np.ndarray
    pairs: np.ndarray
    ranks: np.ndarray
    results: np.ndarray
    neighbours: np.ndarray

    def count(self, texts: pa.Array) -> pa.Array:
        pre_tokens, bounds = _pre_tokenize(texts)
        encoded = pre_tokens.dictionary_encode()
        lengths = pc.utf8_length(encoded.dictionary).to_numpy()
        counts = np.zeros(len(lengths), np.int64)
        for chunk in chunks(lengths, _SYMBOLS_PER_BATCH):
            characters = code_points(
                to_utf8_buffer(encoded.dictionary[chunk])[0].decode()
            )
            counts[chunk] = self._count_pre_tokens(
                characters, lengths_to_bounds(lengths[chunk])
            )
        return pa.array(segment_sums(counts[encoded.indices.to_numpy()], bounds))

    def _count_pre_tokens(
        self, characters: np.ndarray, bounds: np.ndarray
    ) -> np.ndarray:
        symbols = self.symbol_by_code_point.take(characters, mode="clip")
        is_boundary = find(_pair_key(np.roll(symbols, 1), symbols), self.neighbours) < 0
        is_boundary[bounds[:-1]] = True
        starts = np.flatnonzero(is_boundary)
        lengths = np.diff(starts, append=len(symbols))

        token_counts = np.zeros(len(symbols), np.int64)
        is_short = lengths <= _WINDOW
        short_mask = np.repeat(is_short, lengths)
        token_counts[short_mask] = self._survivors(
            symbols[short_mask], lengths[is_short]
        )
        for start, length in zip(starts[~is_short], lengths[~is_short]):
            token_counts[start] = self._count_in_windows(
                symbols[start : start + length], _WINDOW
            )
        # Byte fallback: an out-of-vocabulary character produces one token per UTF-8 byte.
        is_unknown = symbols == _UNMERGEABLE_SYMBOL
        token_counts[is_unknown] = np.searchsorted(
            [0, 0x80, 0x800, 0x10000], characters[is_unknown], "right"
        )
        return segment_sums(token_counts, bounds)

    def _survivors(self, symbols: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Apply BPE merges to the sequences concatenated in `symbols` and return a mask of token start positions."""
        is_token_start = np.ones(len(symbols), bool)
        ends = np.cumsum(lengths)
        original_idx = np.insert(np.arange(len(symbols)), ends, -1)
        symbols = np.insert(symbols, ends, _UNMERGEABLE_SYMBOL)
        lengths = lengths + 1
        pairs = find(_pair_key(symbols, np.roll(symbols, -1)), self.pairs)
        while len(lengths):
            best_pairs = np.minimum.reduceat(
                self.ranks[pairs] << 32 | np.arange(len(pairs)),
                lengths_to_bounds(lengths)[:-1],
            )
            can_merge = best_pairs >> 32 != _NO_RANK
            merge_idx = best_pairs[can_merge] & 0xFFFFFFFF
            symbols[merge_idx] = merged = self.results[pairs[merge_idx]]
            pairs[merge_idx - 1] = find(
                _pair_key(symbols[merge_idx - 1], merged), self.pairs
            )
            pairs[merge_idx] = find(
                _pair_key(merged, symbols[merge_idx + 2]), self.pairs
            )
            is_token_start[original_idx[merge_idx + 1]] = False
            is_active = np.repeat(can_merge, lengths)
            is_active[merge_idx + 1] = False
            active_idx = np.flatnonzero(is_active)
            symbols = symbols[active_idx]
            pairs = pairs[active_idx]
            original_idx = original_idx[active_idx]
            lengths = lengths[can_merge] - 1
        return is_token_start

    def _count_in_windows(self, symbols: np.ndarray, window: int) -> int:
        """Count the tokens of a long sequence in linear time, avoiding a full pass per merge.

        The tokenization is correct if every pair of adjacent tokens is also adjacent in some window. Each window
        therefore starts at a token from the previous window and must reproduce it. On a mismatch, counting restarts
        with twice the window size.
        """

        @lru_cache(maxsize=64)
        def get_token_bounds(window_bytes: bytes) -> np.ndarray:
            window_symbols = np.frombuffer(window_bytes, symbols.dtype)
            return np.append(
                np.flatnonzero(
                    self._survivors(window_symbols, np.array([len(window_symbols)]))
                ),
                len(window_symbols),
            )

        start, count, expected_length = 0, 0, None
        while True:
            bounds = get_token_bounds(symbols[start : start + window].tobytes())
            n_accepted = int(np.searchsorted(bounds, window * 3 // 4)) - 1
            if expected_length not in (None, bounds[1]) or not n_accepted:
                return self._count_in_windows(symbols, 2 * window)
            if start + window >= len(symbols):
                return count + len(bounds) - 1
            start = start + bounds[n_accepted]
            count = count + n_accepted
            expected_length = bounds[n_accepted + 1] - bounds[n_accepted]


def load_merges(model_file: str) -> Merges:
    """Load a BPE model with no normalization, splitting on spaces and byte fallback. Raise for any other model."""
    model = SentencePieceProcessor(model_file=model_file)
    reserved_checks = (
        model.is_control,
        model.is_unknown,
        model.is_byte,
        model.is_unused,
    )
    ids = [
        id_
        for id_ in range(len(model))
        if not any(check(id_) for check in reserved_checks)
    ]
    pieces = [piece.replace(_SPACE_MARK, " ") for piece in model.id_to_piece(ids)]
    vocab = {
        piece: symbol
        for symbol, piece in enumerate(pieces, start=_UNMERGEABLE_SYMBOL + 1)
    }

    char_symbols = {
        ord(piece): symbol for piece, symbol in vocab.items() if len(piece) == 1
    }
    symbol_by_code_point = np.full(max(char_symbols) + 2, _UNMERGEABLE_SYMBOL)
    symbol_by_code_point[list(char_symbols)] = list(char_symbols.values())
    splits = [(piece[:i], piece[i:]) for piece in pieces for i in range(1, len(piece))]
    merge_rules = {
        _pair_key(vocab[a], vocab[b]): vocab[a + b]
        for a, b in splits
        if a in vocab and b in vocab
    }
    pairs, results = np.array(sorted(merge_rules.items())).T.copy()
    rank_by_piece = np.unique(
        [-model.get_score(id_) for id_ in ids], return_inverse=True
    )[1]
    merges = Merges(
        symbol_by_code_point,
        pairs,
        ranks=np.append(rank_by_piece[results - 1], _NO_RANK),
        results=np.append(results, _UNMERGEABLE_SYMBOL),
        neighbours=np.unique(
            [
                _pair_key(
                    vocab.get(a[-1], _UNMERGEABLE_SYMBOL),
                    vocab.get(b[0], _UNMERGEABLE_SYMBOL),
                )
                for a, b in splits
            ]
        ),
    )

    test_texts = [
        "  ﬁ A\t\n\U0010fffd\U0010fffd ",
        *("".join(pieces[i : i + 3]) for i in range(0, len(pieces), 3)),
    ]
    if merges.count(pa.array(test_texts)).to_pylist() != [
        len(ids) for ids in model.encode(test_texts, num_threads=1)
    ]:
        raise ValueError(
            f"{model_file} is not a BPE model with byte fallback that leaves text unnormalised"
        )
    return merges


def _pair_key(left: np.ndarray | int, right: np.ndarray | int) -> np.ndarray | int:
    return left << 32 | right


def _pre_tokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return each word with its leading spaces, and the per-text bounds. Non-empty texts are prefixed with a space."""
    normalized = pc.replace_substring(texts, _SPACE_MARK, " ")
    buffer, text_bounds = to_utf8_buffer(
        pc.if_else(
            pc.equal(normalized, ""),
            normalized,
            pc.utf8_replace_slice(normalized, 0, 0, " "),
        )
    )
    is_space = np.append(np.frombuffer(buffer, np.uint8) == ord(" "), False)
    is_start = is_space & ~np.roll(is_space, 1)
    is_start[text_bounds] = True
    offsets = np.flatnonzero(is_start)
    pre_tokens = pa.LargeStringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(buffer)
    )
    return pre_tokens, np.searchsorted(offsets, text_bounds)
