"""Vectorized word tokenization, with words represented as byte ranges in a shared buffer."""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from touchline.llm.arrays import lengths_to_bounds, mix64, concat_ranges, segment_sums

WHITE_SPACE = b" \t\n\v\f\r"
_NOT_ALPHANUMERIC = bytes(code for code in range(128) if not chr(code).isalnum())
# UTF-8 byte prefixes of Latin-1 punctuation, the General Punctuation block and CJK punctuation.
_WIDE_PUNCTUATION = (b"\xc2", b"\xe2\x80", b"\xe3\x80")
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_PADDING = b"\n" * 8


@dataclass(frozen=True)
class TokenizedTexts:
    """Word `i` is `buffer[starts[i]:ends[i]]`. Text `j` begins at byte `text_starts[j]` and at word `bounds[j]`.

    Each text in the buffer ends with a newline. `unfolded` is the buffer before case folding, which preserves the
    original character counts.
    """

    buffer: bytes
    unfolded: bytes
    text_starts: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @property
    def text_count(self) -> int:
        return len(self.bounds) - 1

    @property
    def lengths(self) -> np.ndarray:
        return self.ends - self.starts

    def heads(self, n_bytes: int) -> np.ndarray:
        """Return the first `n_bytes` bytes (at most eight) of each word, packed into an integer."""
        return self._load(self.starts, np.minimum(self.lengths, n_bytes))

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each full word."""
        lengths = self.lengths
        hashes = mix64(self._load(self.starts, lengths)) + lengths.view(np.uint64)
        long_idx = np.flatnonzero(lengths > 8)
        block_counts = (lengths[long_idx] - 1) >> 3
        block_offsets = concat_ranges(1, block_counts) << 3
        word_idx = np.repeat(long_idx, block_counts)
        tail_blocks = self._load(
            self.starts[word_idx] + block_offsets, lengths[word_idx] - block_offsets
        )
        hashes[long_idx] += segment_sums(
            mix64(tail_blocks ^ mix64(block_offsets)), lengths_to_bounds(block_counts)
        )
        return hashes

    def code_point_spans(
        self, first: np.ndarray, last: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and end code point offsets, within each text, of the spans from word `first` to `last`."""
        continuation_offsets = np.flatnonzero(
            np.frombuffer(self.unfolded, np.int8) < -64
        )
        text_offsets = self.text_starts[
            np.searchsorted(self.bounds, first, "right") - 1
        ]
        byte_offsets = np.stack([text_offsets, self.starts[first], self.ends[last]])
        text_start, start, end = byte_offsets - np.searchsorted(
            continuation_offsets, byte_offsets
        )
        return start - text_start, end - text_start

    def _load(self, offsets: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        uint64_view = np.ndarray(
            (len(self.buffer) - 7,), "<u8", self.buffer, strides=(1,)
        )
        return uint64_view[offsets] & _LOW_BYTE_MASKS.take(lengths, mode="clip")


def to_utf8_buffer(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """Return the texts as a single UTF-8 buffer, along with their byte offsets."""
    texts = texts.cast(pa.large_string())
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return data[bounds[0] : bounds[-1]].to_pybytes(), bounds - bounds[0]


def code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)


def byte_membership_mask(buffer: bytes, members: bytes) -> np.ndarray:
    """Return a boolean mask of the bytes in `buffer` that are in `members`."""
    return np.frombuffer(
        buffer.translate(bytes(code in members for code in range(256))), bool
    )


def tokenize_whitespace(texts: pa.Array) -> TokenizedTexts:
    """Split texts on ASCII whitespace, without normalization."""
    buffer, text_starts = _to_line_buffer(texts)
    return _tokenize_by_mask(
        buffer, text_starts, ~byte_membership_mask(buffer, WHITE_SPACE)
    )


def tokenize_alphanumeric(texts: pa.Array) -> TokenizedTexts:
    """Split texts into alphanumeric runs, case-folded so that uppercasing the input gives the same tokens."""
    buffer, text_starts = _to_line_buffer(pc.utf8_lower(texts))
    data = np.frombuffer(buffer, np.uint8)
    in_word = ~byte_membership_mask(buffer, _NOT_ALPHANUMERIC)
    for prefix in _WIDE_PUNCTUATION:
        if prefix[0] in buffer:
            offsets = np.flatnonzero(data == prefix[0])
            offsets = offsets[data[offsets + len(prefix) - 1] == prefix[-1]]
            in_word[offsets[:, None] + np.arange(len(prefix) + 1)] = False
    folded = buffer.replace("ß".encode(), b"ss").replace("ς".encode(), "σ".encode())
    return replace(_tokenize_by_mask(buffer, text_starts, in_word), buffer=folded)


def _to_line_buffer(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    buffer, bounds = to_utf8_buffer(
        pc.binary_join_element_wise(texts.cast(pa.string()), "", "\n")
    )
    return buffer + _PADDING, bounds


def _tokenize_by_mask(
    buffer: bytes, text_starts: np.ndarray, in_word: np.ndarray
) -> TokenizedTexts:
    starts, ends = (
        np.flatnonzero(np.diff(in_word, prepend=False)).reshape(-1, 2).T.copy()
    )
    return TokenizedTexts(
        buffer, buffer, text_starts, starts, ends, np.searchsorted(starts, text_starts)
    )
