"""CGK fingerprints that embed edit distance into Hamming distance (Chakraborty, Goldenberg and Koucký, 2016).

A random walk scans the characters of a text. Each step emits the current character, and a random bit keyed by the step
and that character decides whether the walk advances. All texts use the same random bits. After an edit, the walks of
two texts diverge until they realign and emit the same output again, so a few edits change only a few steps.

A fingerprint holds 32 four-bit samples from each of 8 walks. Every 16 samples of a walk form an LSH band, and similar
texts are likely to match in at least one band (Zhang and Zhang, 2017). Steps are chosen by reservoir sampling, so each
sample can come from anywhere in the text, and comes from the same step in texts of similar length.
"""

from __future__ import annotations

from functools import partial, reduce
from itertools import count
from operator import add

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_count, concat, lower, lpad, shiftright

from touchline.llm.arrays import to_list_array, lengths_to_bounds, mix64
from touchline.llm.frames import apply_text_udf, iter_slices
from touchline.llm.words import code_points, to_utf8_buffer

_WALKS = 8
_SAMPLES_PER_WALK = 32
_SAMPLES_PER_BAND = 16
BANDS = _WALKS * _SAMPLES_PER_WALK // _SAMPLES_PER_BAND

# Code points are reduced to one byte modulo a prime. The end marker is outside that range, and walks never pass it.
_ALPHABET_SIZE = 251
_END_MARKER = 255
_STEPS_PER_BATCH = 256
# Each step is vectorised over all texts in a slice, so large slices amortise the cost of the longest text.
_SLICE_BYTES = 32 << 20


def with_fingerprints(docs: DataFrame, seed: int = 0) -> DataFrame:
    """Add a `fingerprint` column, an array of `BANDS` integers computed from the full text, without a shuffle.

    The fingerprint depends only on the text and the seed. It is all zeros for null and empty texts.
    """
    return docs.withColumn("fingerprint", fingerprint("text", seed))


def fingerprint(text: Column | str, seed: int = 0) -> Column:
    return apply_text_udf(
        partial(embed, seed=seed), "array<bigint>", text, _SLICE_BYTES
    )


def as_hex(bands: Column) -> Column:
    """Format a fingerprint as a hex string with one digit per sample."""
    return lower(
        concat(
            *(lpad(F.hex(bands[band]), _SAMPLES_PER_BAND, "0") for band in range(BANDS))
        )
    )


def fingerprint_similarity(a: Column, b: Column) -> Column:
    """Return the fraction of matching samples: 1 for identical texts, about 0.1 for unrelated ones."""

    def count_mismatches(band: int) -> Column:
        diff_bits = a[band].bitwiseXOR(b[band])
        mismatch_flags = reduce(
            lambda acc, shift: acc.bitwiseOR(shiftright(acc, shift)), (1, 2), diff_bits
        )
        return bit_count(mismatch_flags.bitwiseAND(0x1111111111111111))

    return 1 - reduce(add, map(count_mismatches, range(BANDS))) / (
        BANDS * _SAMPLES_PER_BAND
    )


def count_shared_bands(a: Column, b: Column) -> Column:
    return reduce(add, ((a[band] == b[band]).cast("int") for band in range(BANDS)))


def embed(texts: pa.Array, seed: int = 0) -> pa.ListArray:
    """Run the random walks to the end of every text, in lockstep, and return the samples packed into bands."""
    symbols, starts = _encode_symbols(texts)
    samples = np.zeros((_WALKS, _SAMPLES_PER_WALK, len(texts)), np.uint8)
    active_rows = np.arange(len(texts))
    positions = np.tile(starts, (_WALKS, 1))
    walk_masks = (1 << np.arange(_WALKS, dtype=np.uint8))[:, None]
    for first_step in count(0, _STEPS_PER_BATCH):
        unfinished = (symbols[positions] != _END_MARKER).any(axis=0)
        active_rows = active_rows[unfinished]
        positions = np.ascontiguousarray(positions[:, unfinished])
        if not len(active_rows):
            break
        advance_tables, updates_by_step = _shared_randomness(first_step, seed)
        for step, advance_table in enumerate(advance_tables):
            current = symbols.take(positions)
            for walk, sample, digit_table in updates_by_step.get(step, ()):
                in_bounds = np.flatnonzero(current[walk] != _END_MARKER)
                samples[walk, sample, active_rows[in_bounds]] = digit_table[
                    current[walk, in_bounds]
                ]
            advance_bits = np.ndarray(
                current.shape, np.uint8, current.tobytes().translate(advance_table)
            )
            positions += (advance_bits & walk_masks).astype(bool)
    digits = samples.reshape(-1, len(texts)).T
    bands = (
        np.ascontiguousarray(digits[:, 0::2] << 4 | digits[:, 1::2])
        .view(">i8")
        .astype(np.int64)
    )
    return to_list_array(bands.reshape(-1), np.arange(len(texts) + 1) * BANDS)


def _encode_symbols(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a buffer of one-byte symbols with an end marker after each text, and the start offset of each text."""
    lengths = pc.utf8_length(texts).to_numpy()
    bounds = lengths_to_bounds(lengths + 1)
    symbols = np.empty(bounds[-1], np.uint8)
    for chunk in iter_slices(texts):
        encoded = (
            code_points(to_utf8_buffer(texts[chunk])[0].decode()) % _ALPHABET_SIZE
        ).astype(np.uint8)
        symbols[bounds[chunk.start] : bounds[chunk.stop]] = np.insert(
            encoded, np.cumsum(lengths[chunk]), _END_MARKER
        )
    return symbols, bounds[:-1]


def _shared_randomness(
    first_step: int, seed: int
) -> tuple[np.ndarray, dict[int, list]]:
    """Generate the advance tables (one byte per symbol, one bit per walk) and reservoir updates for a batch of steps.

    Step `n` (1-based) replaces a sample with probability `1 / n`. Each update has its own symbol-to-digit table.
    """
    steps = np.arange(first_step, first_step + _STEPS_PER_BATCH, dtype=np.uint64)[
        :, None
    ]
    keys = mix64(steps ^ mix64(np.array([seed])))
    advance_tables = mix64(keys + np.arange(32, dtype=np.uint64)).view(np.uint8)
    advance_tables[:, _END_MARKER] = 0
    draws = mix64(keys - np.arange(1, 1 + _WALKS * _SAMPLES_PER_WALK, dtype=np.uint64))
    update_steps, update_slots = np.nonzero(
        draws <= np.iinfo(np.uint64).max // (steps + 1)
    )
    digit_tables = (
        mix64(
            draws[update_steps, update_slots, None] + np.arange(32, dtype=np.uint64)
        ).view(np.uint8)
        >> 4
    )
    updates_by_step = {}
    for step, slot, digit_table in zip(
        update_steps.tolist(), update_slots.tolist(), digit_tables
    ):
        updates_by_step.setdefault(step, []).append(
            (*divmod(slot, _SAMPLES_PER_WALK), digit_table)
        )
    return advance_tables, updates_by_step
