"""Vectorised edit distances for batches of pairs drawn from a shared set of texts."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view

from touchline.llm.arrays import lengths_to_bounds, chunks
from touchline.llm.words import code_points, to_utf8_buffer

_DIAGONALS_PER_BATCH = 1 << 16
_CHARACTERS_PER_BATCH = 1 << 20
_SINGLE_EXTENSION_STEPS = 3
_INITIAL_STRIDE = 16
_MAX_STRIDE = 4096


def pair_distances(
    texts: pa.Array, a: np.ndarray, b: np.ndarray, limits: np.ndarray
) -> np.ndarray:
    """Return the Levenshtein distances in code points between `texts[a]` and `texts[b]`, or -1 if over the limit."""
    lengths = pc.utf8_length(texts).to_numpy().astype(np.int64)
    starts = lengths_to_bounds(lengths + 1)
    characters = code_points(to_utf8_buffer(texts)[0].decode()).astype(np.int32)
    # Terminate each text with a per-side sentinel that matches nothing on the other side.
    left, right = (
        np.pad(np.insert(characters, np.cumsum(lengths), sentinel), (0, _MAX_STRIDE))
        for sentinel in (-1, -2)
    )
    shorter, longer = np.where(lengths[a] <= lengths[b], [a, b], [b, a])
    length_diffs = lengths[longer] - lengths[shorter]
    pairs = np.stack(
        [
            starts[shorter],
            starts[shorter + 1] - 1,
            starts[longer] - starts[shorter],
            length_diffs,
            limits,
        ]
    )

    order = np.lexsort((length_diffs, limits))
    order = order[length_diffs[order] <= limits[order]]
    distances = np.full(len(a), -1)
    for batch in chunks(2 * limits[order] + 3, _DIAGONALS_PER_BATCH):
        distances[order[batch]] = _ukkonen_distances(
            left, right, pairs[:, order[batch]]
        )
    return distances


def _ukkonen_distances(
    left: np.ndarray, right: np.ndarray, pairs: np.ndarray
) -> np.ndarray:
    """Compute edit distances by tracking the furthest position in `left` per diagonal and edit count (Ukkonen, 1985).

    Each column of `pairs` describes one pair: the start and end of the shorter text, the relative offset of the longer
    text, the target diagonal on which both end, and the edit limit.
    """
    distances, pending, main_diagonal = (
        np.full(pairs.shape[1], -1),
        np.arange(pairs.shape[1]),
        pairs[-1].max() + 1,
    )
    furthest = np.tile(pairs[0] - 1, (2 * main_diagonal + 1, 1))
    windows = [sliding_window_view(side, _MAX_STRIDE) for side in (left, right)]
    edits = 0
    while len(pending):
        _, ends, shifts, target_diagonals, limits = pairs
        low = max(-edits, (target_diagonals - limits).min() + edits)
        high = min(edits, (target_diagonals + limits).max() - edits)
        diagonals = np.arange(low, high + 1)[:, None]
        frontier = furthest[main_diagonal + low - 1 : main_diagonal + high + 2]
        rows = np.maximum(frontier[:-2], np.maximum(frontier[1:-1], frontier[2:]) + 1)
        rows = np.minimum(
            np.minimum(rows, ends), ends + target_diagonals - diagonals
        ).reshape(-1)
        offsets = (shifts + diagonals).reshape(-1)
        active = np.flatnonzero(left.take(rows) == right.take(rows + offsets))
        for _ in range(_SINGLE_EXTENSION_STEPS):
            rows[active] = next_rows = rows[active] + 1
            active = active[left[next_rows] == right[next_rows + offsets[active]]]
        _extend_diagonals(*windows, rows, offsets, active)
        frontier[1:-1] = rows.reshape(len(diagonals), -1)

        is_finished = (
            furthest[main_diagonal + target_diagonals, np.arange(len(pending))] == ends
        )
        distances[pending[is_finished]] = edits
        is_pending = ~is_finished & (limits > edits)
        if not is_pending.all():
            pending, pairs, furthest = (
                array.compress(is_pending, axis=-1)
                for array in (pending, pairs, furthest)
            )
        edits += 1
    return distances


def _extend_diagonals(
    left: np.ndarray,
    right: np.ndarray,
    rows: np.ndarray,
    offsets: np.ndarray,
    active: np.ndarray,
) -> None:
    """Advance `rows[active]` in place to the first mismatch between the `left` and `right` windows."""
    stride = _INITIAL_STRIDE
    while len(active):
        stride = min(stride, _MAX_STRIDE, 1 + _CHARACTERS_PER_BATCH // len(active))
        positions = rows[active]
        mismatches = (
            left[positions, :stride] != right[positions + offsets[active], :stride]
        )
        first_mismatch = mismatches.argmax(axis=1)
        has_mismatch = (first_mismatch > 0) | mismatches[:, 0]
        rows[active] = positions + np.where(has_mismatch, first_mismatch, stride)
        active, stride = active[~has_mismatch], 4 * stride
