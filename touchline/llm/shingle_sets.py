"""Word shingle sets and the vectorised steps of the Jaccard similarity join that run within a task."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from touchline.llm.arrays import (
    to_list_array,
    lengths_to_bounds,
    find,
    mix64,
    segment_ids,
    iter_pair_batches,
    concat_ranges,
    segment_sums,
    split_segments,
)
from touchline.llm.frames import to_struct_array, iter_slices
from touchline.llm.tiles import flagged_indices
from touchline.llm.words import tokenize_whitespace

FREQUENCY_BINS = 1 << 22
_SHINGLES_PER_BATCH = 1 << 22
_NUM_ANCHORS = 6
_HISTOGRAM_BINS = 128
_HASH_BITS = 57


@dataclass(frozen=True)
class Similarity:
    """Jaccard similarity on `words`-word shingles. Sets match at or above `threshold`. All comparisons are exact."""

    words: int
    threshold: Fraction

    def links(
        self, overlap: np.ndarray, size: np.ndarray, other_size: np.ndarray
    ) -> np.ndarray:
        numerator, denominator = self.threshold.as_integer_ratio()
        return (numerator + denominator) * overlap >= numerator * (size + other_size)

    def prefix_length(self, size: np.ndarray) -> np.ndarray:
        """Return the prefix filter length. Under any global ordering, the prefixes of matching sets share a shingle."""
        numerator, denominator = self.threshold.as_integer_ratio()
        return np.minimum(size, size * (denominator - numerator) // denominator + 1)

    def allowance(self, size: np.ndarray) -> np.ndarray:
        """Return each set's mismatch budget. The symmetric difference of matching sets is at most their total budget."""
        numerator, denominator = self.threshold.as_integer_ratio()
        return -(-size * (denominator - numerator) // (denominator + numerator))

    def sets(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the sorted, distinct shingles of each text as a flat array, along with the segment bounds.

        Each shingle is a 57-bit hash prefixed with its inverted length, so that long shingles, which texts rarely
        share by chance, sort first.
        """
        words = tokenize_whitespace(pc.ascii_lower(texts))
        counts = np.diff(words.bounds)
        # Zero-pad each text so that a text with too few words still yields one shorter shingle.
        padded_bounds = words.bounds + np.arange(len(words.bounds)) * (self.words - 1)
        hashes, lengths = np.zeros((2, padded_bounds[-1] + self.words), np.uint64)
        positions = concat_ranges(padded_bounds[:-1], counts)
        hashes[positions], lengths[positions] = words.hashes(), words.lengths
        shingle_hashes, shingle_lengths = np.zeros((2, padded_bounds[-1]), np.uint64)
        for shift in range(self.words):
            shingle_hashes *= np.uint64(0xD6E8FEB86659FD93)
            shingle_hashes += hashes[shift : shift + len(shingle_hashes)]
            shingle_lengths += lengths[shift : shift + len(shingle_lengths)]
        encoded = (63 - np.minimum(shingle_lengths, 63)) << _HASH_BITS | mix64(
            shingle_hashes
        ) >> 64 - _HASH_BITS

        counts = np.maximum(counts - self.words + 1, np.minimum(counts, 1))
        shingles = encoded.view(np.int64)[concat_ranges(padded_bounds[:-1], counts)]
        bounds = lengths_to_bounds(counts)
        for segment in split_segments(shingles, bounds):
            segment.sort()
        is_new = np.diff(shingles, prepend=-1, append=-1) != 0
        is_new[bounds] = True
        unique_idx = np.flatnonzero(is_new[:-1])
        return shingles[unique_idx], np.searchsorted(unique_idx, bounds)


def repeated_shingles(
    batches: Iterator[pa.RecordBatch], similarity: Similarity
) -> Iterator[pa.RecordBatch]:
    """Yield the frequency bin (`cell`) and `count` of each shingle found in at least three texts of a buffered chunk."""

    def count_repeats(sets: list[np.ndarray]) -> pa.RecordBatch:
        shingles = np.concatenate(sets)
        shingles.sort()
        repeated, excess_counts = np.unique(
            shingles[2:][shingles[2:] == shingles[:-2]], return_counts=True
        )
        return pa.record_batch(
            {
                "cell": (repeated % FREQUENCY_BINS).astype(np.int32),
                "count": excess_counts + 2,
            }
        )

    buffer = []
    for batch in batches:
        for row_slice in iter_slices(batch["text"]):
            buffer.append(similarity.sets(batch["text"][row_slice])[0])
            if sum(map(len, buffer)) >= _SHINGLES_PER_BATCH:
                yield count_repeats(buffer)
                buffer = []
    if buffer:
        yield count_repeats(buffer)


PROFILE_SCHEMA = (
    "digest struct<low: bigint, high: bigint>, size bigint, allowance bigint, anchors array<bigint>, "
    "centrality double, histogram array<tinyint>, prefix array<bigint>"
)


def profile(
    texts: pa.Array, similarity: Similarity, levels: np.ndarray
) -> pa.StructArray:
    """Compute the join metadata for each shingle set. `levels` holds the log count of each frequency bin.

    `anchors` are a set's smallest hashes (a bottom-k MinHash sketch), which similar sets mostly share. Among near
    duplicates, `centrality` is highest for the least edited one, whose shingles all have similar frequencies.
    `histogram` holds the shingle count per hash bucket, modulo 256. `prefix` holds the rarest shingles under a global
    ordering shared by all sets.
    """
    shingles, bounds = similarity.sets(texts)
    sizes = np.diff(bounds)
    hashes = mix64(shingles)
    log_freqs = levels[shingles & FREQUENCY_BINS - 1]
    lengths = similarity.prefix_length(sizes)
    prefixes = []
    anchors = []
    median_log_freqs = np.zeros(len(texts), np.int8)
    for row, (start, end, length) in enumerate(
        zip(bounds.tolist(), bounds[1:].tolist(), lengths.tolist())
    ):
        order = start + log_freqs[start:end].argsort(kind="stable")
        prefixes.append(shingles[order[:length]])
        anchors.append(np.sort(hashes[start:end])[:_NUM_ANCHORS])
        median_log_freqs[row] = log_freqs[order[len(order) // 2]] if length else 0

    low, high = (
        segment_sums(values, bounds).view(np.int64)
        for values in (hashes, mix64(hashes))
    )
    deviation = segment_sums(
        np.abs(log_freqs - np.repeat(median_log_freqs, sizes)), bounds
    ) / np.maximum(sizes, 1)
    bins = segment_ids(bounds) * _HISTOGRAM_BINS + (shingles & _HISTOGRAM_BINS - 1)
    histograms = np.bincount(bins, minlength=len(texts) * _HISTOGRAM_BINS).astype(
        np.int8
    )
    return to_struct_array(
        digest=to_struct_array(low=low, high=high),
        size=sizes,
        allowance=similarity.allowance(sizes),
        anchors=to_list_array(
            np.concatenate(anchors).view(np.int64),
            lengths_to_bounds(np.minimum(sizes, _NUM_ANCHORS)),
        ),
        centrality=high * 2.0**-83 - deviation,
        histogram=to_list_array(
            histograms, np.arange(len(texts) + 1) * _HISTOGRAM_BINS
        ),
        prefix=to_list_array(np.concatenate(prefixes), lengths_to_bounds(lengths)),
    )


def differences(rows: pa.RecordBatch, similarity: Similarity) -> dict:
    """For each set that matches its candidate leader, return the shingles `added` and `removed` relative to it."""
    members, leaders = (
        split_segments(*similarity.sets(rows[name])) for name in ("text", "leader_text")
    )
    added = [a[find(a, b) < 0] for a, b in zip(members, leaders)]
    removed = [b[find(b, a) < 0] for a, b in zip(members, leaders)]
    is_match = pa.array(
        [
            similarity.links(len(a) - len(new), len(a), len(b))
            for a, b, new in zip(members, leaders, added)
        ]
    )
    columns = {
        "set_id": rows["set_id"],
        "family": rows["family"],
        "added": added,
        "removed": removed,
    }
    return {name: pa.array(column).filter(is_match) for name, column in columns.items()}


def skip_search(
    tiles: pa.RecordBatch, tile: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the candidate pairs in each posting list that pass the positional filter and then the histogram filter."""
    sizes, reaches, slacks = (
        tiles[name].to_numpy() for name in ("size", "reach", "slack")
    )
    histograms = tiles["histogram"].flatten().to_numpy().reshape(-1, _HISTOGRAM_BINS)
    for probe, entry in probe_inverted_index(
        tile,
        sizes,
        reaches,
        flagged_indices(tiles, "probes"),
        flagged_indices(tiles, "indexed"),
    ):
        distance_lower_bound = (
            np.abs(histograms[probe] - histograms[entry])
            .view(np.uint8)
            .sum(axis=1, dtype=np.uint16)
        )
        is_candidate = distance_lower_bound <= slacks[probe] + slacks[entry]
        yield probe[is_candidate], entry[is_candidate]


def probe_inverted_index(
    list_ids: np.ndarray,
    sizes: np.ndarray,
    size_limits: np.ndarray,
    probes: np.ndarray,
    indexed: np.ndarray,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pair each probe with the indexed entries in its posting list that are no larger and pass the positional filter.

    An entry's size limit is the size of the largest set it can still match if this is their first common shingle. The
    limit decreases as the position increases. Posting lists are split into blocks by set size, each sorted by
    position. A probe stops scanning a block at the first entry whose limit is below the probe's size, and skips the
    leading blocks whose first entries all fail that check.
    """
    entries = indexed[
        np.lexsort((-size_limits[indexed], sizes[indexed], list_ids[indexed]))
    ]
    block_keys, block_starts, block_ids = np.unique(
        list_ids[entries] << 32 | sizes[entries], return_index=True, return_inverse=True
    )
    max_limit_keys = np.maximum.accumulate(
        list_ids[entries[block_starts]] << 32 | size_limits[entries[block_starts]]
    )
    position_keys = (block_ids << 32) - size_limits[entries]

    first_block = np.searchsorted(
        max_limit_keys, list_ids[probes] << 32 | sizes[probes]
    )
    end_block = np.searchsorted(
        block_keys,
        list_ids[probes] << 32 | np.minimum(sizes, size_limits)[probes],
        "right",
    )
    for probe, block in iter_pair_batches(
        probes, first_block, np.maximum(end_block - first_block, 0)
    ):
        scan_lengths = (
            np.searchsorted(position_keys, (block << 32) - sizes[probe], "right")
            - block_starts[block]
        )
        for probe_idx, entry_idx in iter_pair_batches(
            probe, block_starts[block], scan_lengths
        ):
            yield probe_idx, entries[entry_idx]


def derived_answers(rows: pa.RecordBatch, similarity: Similarity) -> dict:
    """For paired member batches of families `a` and `b`, count each set's matching documents in the other as `links`.

    Only the two leaders are compared in full. As a vector, each member is its leader plus a small signed delta, so the
    overlap of two members is the leaders' overlap plus three dot products that only involve the changed shingles.
    """
    leaders = zip(
        *(split_segments(*similarity.sets(rows[name])) for name in ("text_a", "text_b"))
    )
    row_numbers, set_ids, match_counts = [], [], []
    for row, (leader_a, leader_b) in enumerate(leaders):
        a = _MemberBatch.of(rows["members_a"][row].values)
        b = _MemberBatch.of(rows["members_b"][row].values)
        leader_overlap = np.count_nonzero(find(leader_a, leader_b) >= 0)
        overlaps = (
            leader_overlap
            + a.gain_with(leader_b)[:, None]
            + b.gain_with(leader_a)
            + a.joint_gain(b)
        )
        is_match = similarity.links(overlaps, a.sizes[:, None], b.sizes) & (
            a.set_ids[:, None] != b.set_ids
        )
        sides = [(a, is_match @ b.copies), (b, a.copies @ is_match)]
        for batch, counts in sides[: 1 if a.set_ids[0] in b.set_ids else 2]:
            row_numbers.append(np.full(np.count_nonzero(counts), row))
            set_ids.append(batch.set_ids[counts > 0])
            match_counts.append(counts[counts > 0])
    families = {
        name: rows[name].take(np.concatenate(row_numbers)) for name in ("a", "b")
    }
    return {
        **families,
        "set_id": np.concatenate(set_ids),
        "links": np.concatenate(match_counts),
    }


@dataclass(frozen=True)
class _MemberBatch:
    """A batch of family members, delta-encoded against their leader.

    Member `member[i]` adds (`sign[i]` is 1) or removes (-1) the shingle `changes[i]`.
    """

    set_ids: np.ndarray
    sizes: np.ndarray
    copies: np.ndarray
    member: np.ndarray
    changes: np.ndarray
    sign: np.ndarray

    @classmethod
    def of(cls, members: pa.StructArray) -> _MemberBatch:
        change_lists = members.field("added"), members.field("removed")
        added, removed = (changes.flatten().to_numpy() for changes in change_lists)
        return cls(
            *(members.field(name).to_numpy() for name in ("set_id", "size", "copies")),
            member=np.concatenate(
                [segment_ids(changes.offsets.to_numpy()) for changes in change_lists]
            ),
            changes=np.concatenate([added, removed]),
            sign=np.repeat([1, -1], [len(added), len(removed)]),
        )

    def gain_with(self, shingles: np.ndarray) -> np.ndarray:
        """Return each member's overlap with `shingles` minus its leader's overlap."""
        overlap_deltas = self.sign * (find(self.changes, shingles) >= 0)
        return np.bincount(self.member, overlap_deltas, len(self.sizes)).astype(
            np.int64
        )

    def joint_gain(self, other: _MemberBatch) -> np.ndarray:
        """Return the pairwise overlap correction for shingles changed by members of both batches."""
        common = np.intersect1d(self.changes, other.changes)
        return (self._signs_of(common) @ other._signs_of(common).T).astype(np.int64)

    def _signs_of(self, shingles: np.ndarray) -> np.ndarray:
        signs = np.zeros((len(self.sizes), len(shingles) + 1), np.float32)
        signs[self.member, find(self.changes, shingles)] = self.sign
        return signs[:, :-1]
