"""Classes of texts that are few edits apart for their length: equal bands propose, and edit distance decides.

A fingerprint's bands survive a small number of edits, even in a short text. A long text may have so many that its
walks fall out of step, so each text also gets bands of its least-hashed runs of characters (Li, Owen and Zhang, 2012).
Whether those survive depends only on the share of the text that is edited.

Every text is first verified against the head of each of its buckets, which unites a crowd of near copies in linear
work. The buckets that still hold several classes are then searched in tiles, for pairs from different classes. A
loose family has far more such pairs than texts, so pairs are verified in packs that share their texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    asc_nulls_last,
    ceil,
    coalesce,
    col,
    concat,
    explode,
    greatest,
    lit,
    md5,
    monotonically_increasing_id,
    pmod,
    posexplode,
    struct,
    unhex,
    when,
    xxhash64,
    zeroifnull,
)

from touchline.llm.arrays import (
    to_list_array,
    lengths_to_bounds,
    mix64,
    segment_ids,
    iter_pair_batches,
)
from touchline.llm.edit_pairs import pair_distances
from touchline.llm.fingerprints import fingerprint
from touchline.llm.frames import apply_text_udf, sanitize_text
from touchline.llm.sieve import BitmapFilter
from touchline.llm.tiles import TILE_ENTRIES, flagged_indices, search_lists
from touchline.llm.words import code_points, to_utf8_buffer
from touchline.operators.components import connected_components
from touchline.operators.keyed import first_per_key, hint_shuffle_if_large, skew_join
from touchline.sources.scratch import ScratchSpace, materialize

BASE_EDITS = 8
EDIT_PERCENT = 3
_CHARACTERS_PER_EDIT = 10
# Scattered edits in 3% of a text leave 69% of its runs and 15% of its bands, so one of 32 is equal in 99% of cases.
_SHINGLE_LENGTH = 12
_MINHASHES_PER_BAND = 3
_MINHASH_BANDS = 32
_VECTORISED_EXTENSION_STEPS = 4
# How many cells count the runs of each length. An edit changes the counts of runs of length `n` by `2 * n` at most.
_HISTOGRAM_BINS = {1: 64, 2: 192}
# Hashing takes many passes over a slice, which are fastest while its arrays fit the processor's cache.
_HASH_BATCH_BYTES = 1 << 17
_BATCH_CHARACTERS = 1 << 22
_BATCHES_PER_CORE = 2
# A pair takes about as much of a pack's memory as this many characters.
_PAIR_CHARACTERS = 16


def edit_classes(
    docs: DataFrame,
    max_edits: int = BASE_EDITS,
    seed: int = 0,
    percent: int = EDIT_PERCENT,
) -> DataFrame:
    """One row per document: `doc_id`, and as `class_id` the least id that a chain of links reaches.

    Texts link if they have an equal band and their edits are at most `percent` of the longer one's length. Where that
    is more, `max_edits` are allowed instead, but never more than one edit for every ten characters. So every link is
    true, while a true pair is found with a high probability, which falls for a `percent` above the default.
    Equal texts always link, also null and empty ones and repeated rows. A null id is never the least. Other columns
    are ignored, and no rows give no rows.
    """
    if not 0 <= percent < 100:
        raise ValueError("percent must be from 0 to 99")
    texts = docs.select("doc_id", sanitize_text().alias("text")).withColumn(
        "digest", unhex(md5("text"))
    )
    with ScratchSpace(docs.sparkSession) as scratch:
        run_bands = apply_text_udf(
            partial(_minhash_bands, seed=seed),
            "array<bigint>",
            max_bytes=_HASH_BATCH_BYTES,
        )
        described = {
            "member": monotonically_increasing_id(),
            "length": F.length("text").cast("bigint"),
            "histogram": apply_text_udf(
                _character_histograms, "binary", max_bytes=_HASH_BATCH_BYTES
            ),
            "bands": concat(fingerprint("text", seed), run_bands),
        }
        rows = scratch.save(texts.withColumns(described).drop("text"))
        firsts = first_per_key(rows, ["digest"], [asc_nulls_last("doc_id"), "member"])
        distinct = scratch.save(
            firsts.join(
                rows.groupBy("digest").agg(F.count("*").alias("copies")), "digest"
            )
        )

        def links_of_pack(pairs: pa.Table, compared: pa.Table) -> pa.Table:
            return _verify_pairs(pairs, compared, max_edits, percent)

        def verified(entries: DataFrame) -> DataFrame:
            entries = scratch.save(entries).join(
                distinct.select("member", "length", "histogram"), "member"
            )
            candidates = search_lists(
                entries,
                partial(_find_candidate_pairs, max_edits=max_edits, percent=percent),
                with_tile=True,
            )
            pairs, compared = (
                part.groupBy("pack")
                for part in _packs(candidates, distinct, texts, scratch)
            )
            return scratch.save(
                pairs.cogroup(compared).applyInArrow(
                    links_of_pack, "a bigint, b bigint"
                )
            )

        def labelled(links: DataFrame) -> DataFrame:
            labels = connected_components(links, scratch).toDF("member", "label")
            joined = distinct.select("member", "digest", "doc_id").join(
                labels, "member", "left"
            )
            return scratch.save(joined.withColumn("label", coalesce("label", "member")))

        shared = _colliding_bucket_entries(distinct, scratch)
        with_heads = verified(_index_representatives(shared))
        others = verified(_index_non_representatives(shared, labelled(with_heads)))
        classes = labelled(with_heads.union(others))
        named = skew_join(
            classes,
            classes.groupBy("label").agg(F.min("doc_id").alias("class_id")),
            ["label"],
        )
        return materialize(
            skew_join(rows, named.select("digest", "class_id"), ["digest"]).select(
                "doc_id", "class_id"
            )
        )


def edit_distance(
    a: Column, b: Column, limit: int = BASE_EDITS, percent: int = EDIT_PERCENT
) -> Column:
    """The Levenshtein distance in code points, or null if it is over both `limit` and `percent` of the longer text.

    It is also null if a text is. Unlike the built-in function, this takes time in proportion to the length plus the
    square of the distance, so it suits long texts. Texts whose lengths are too far apart do not travel to Python.
    """

    def distance(x: str, y: str) -> int | None:
        return bounded_distance(x, y, max(limit, max(len(x), len(y)) * percent // 100))

    def distances(left: pa.Array, right: pa.Array) -> pa.Array:
        pairs = ((x.as_py(), y.as_py()) for x, y in zip(left, right))
        return pa.array(
            [None if None in pair else distance(*pair) for pair in pairs], pa.int32()
        )

    length_a, length_b = (F.length(text).cast("bigint") for text in (a, b))
    gap = F.abs(length_a - length_b)
    possible = (gap <= limit) | (gap * 100 <= greatest(length_a, length_b) * percent)
    return arrow_udf(distances, "int").asNondeterministic()(
        when(possible, a), when(possible, b)
    )


def bounded_distance(a: str, b: str, limit: int) -> int | None:
    """Follow the furthest point that each number of edits reaches on each diagonal (Ukkonen, 1985)."""
    goal = len(b) - len(a)
    if a == b:
        return 0
    if abs(goal) > limit:
        return None
    # Each text ends in a mark that equals nothing in the other.
    left, right = (
        np.append(code_points(text).astype(np.int32), np.int32(end))
        for text, end in ((a, -1), (b, -2))
    )
    furthest = np.full(2 * limit + 3, -1)
    middle = limit + 1
    for edits in range(limit + 1):
        spare = limit - edits
        low = max(-edits, -len(a), goal - spare)
        high = min(edits, len(b), goal + spare)
        diagonals = np.arange(low, high + 1)
        before = furthest[middle + low - 1 : middle + high + 2]
        rows = np.maximum(before[:-2], np.maximum(before[1:-1], before[2:]) + 1)
        rows = np.minimum(np.minimum(rows, len(a)), len(b) - diagonals)
        sliding = np.flatnonzero(left[rows] == right[rows + diagonals])
        for _ in range(_VECTORISED_EXTENSION_STEPS):
            if len(sliding) > 2:
                rows[sliding] += 1
                sliding = sliding[
                    left[rows[sliding]] == right[rows[sliding] + diagonals[sliding]]
                ]
        for place in sliding.tolist():
            rows[place] = _extend_diagonal(a, b, int(rows[place]), low + place)
        before[1:-1] = rows
        if furthest[middle + goal] == len(a):
            return edits
    return None


def _extend_diagonal(a: str, b: str, row: int, diagonal: int) -> int:
    """The first row from `row` on at which `a` differs from `b`, shifted by `diagonal`."""
    end, stride = min(len(a), len(b) - diagonal), 1
    while stride:
        if row + stride <= end and a.startswith(
            b[row + diagonal : row + diagonal + stride], row
        ):
            row, stride = row + stride, 2 * stride
        else:
            stride //= 2
    return row


def _packs(
    candidates: DataFrame, members: DataFrame, texts: DataFrame, scratch: ScratchSpace
) -> tuple[DataFrame, DataFrame]:
    """The candidates, each in a `pack` of bounded size, and the `member` and `text` of all that each pack compares.

    The pairs of a tile share their texts and stay together, unless those are so long that it is cut into a grid again.
    """
    sized = skew_join(
        candidates, members.select(col("member").alias("a"), "length"), ["a"]
    )
    cuts = ceil((col("length") + 1) * TILE_ENTRIES / _BATCH_CHARACTERS)
    block = xxhash64("tile", cuts, *(pmod(xxhash64(cuts, side), cuts) for side in "ab"))
    pairs = scratch.save(sized.select(block.alias("block"), "a", "b"))
    uses = pairs.select("block", explode(array("a", "b")).alias("member")).distinct()
    uses, measured = scratch.save_measured(
        uses.join(members.select("member", "digest", "length"), "member"),
        count=F.count("*"),
        characters=zeroifnull(F.sum("length")),
    )
    likely = BitmapFilter(uses.select("digest"), measured["count"]).passing(
        texts, col("digest")
    )
    found = first_per_key(likely, ["digest"], ["doc_id"]).join(
        uses.hint("shuffle_hash"), "digest"
    )

    cores = texts.sparkSession.sparkContext.defaultParallelism
    size = measured["characters"] + _PAIR_CHARACTERS * pairs.count()
    count = max(_BATCHES_PER_CORE * cores, size // _BATCH_CHARACTERS)
    pack = pmod("block", lit(count)).alias("pack")
    packed = pairs.select(pack, "a", "b"), found.select(pack, "member", "text")
    return tuple(rows.repartition(count, "pack") for rows in packed)


def _verify_pairs(
    pairs: pa.Table, texts: pa.Table, max_edits: int, percent: int
) -> pa.Table:
    """The pairs of a pack that are few enough edits apart."""
    texts = texts.sort_by("member")
    a, b = (
        np.searchsorted(texts["member"].to_numpy(), pairs[side].to_numpy())
        for side in "ab"
    )
    lengths = pc.utf8_length(texts["text"]).to_numpy().astype(np.int64)
    longer = np.maximum(lengths[a], lengths[b])
    limits = np.minimum(
        np.maximum(max_edits, longer * percent // 100), longer // _CHARACTERS_PER_EDIT
    )
    return pairs.select(["a", "b"]).filter(
        pair_distances(texts["text"].combine_chunks(), a, b, limits) >= 0
    )


def _character_histograms(texts: pa.Array) -> pa.BinaryArray:
    """Counts of characters and of pairs of them, by hash and modulo 256. A text's last pair ends with its end."""
    characters = code_points(to_utf8_buffer(texts)[0].decode()).astype(np.uint32)
    lengths = pc.utf8_length(texts).to_numpy()
    following = np.roll(characters, -1)
    following[np.cumsum(lengths)[lengths > 0] - 1] = 0
    hashes = {
        1: characters,
        2: (characters * np.uint32(0x85EBCA6B) ^ following) * np.uint32(0x9E3779B1)
        >> 16,
    }
    counts = []
    for length, cells in _HISTOGRAM_BINS.items():
        places = np.repeat(np.arange(len(texts)) * cells, lengths) + (
            hashes[length] - hashes[length] // cells * cells
        )
        counts.append(
            np.bincount(places, minlength=len(texts) * cells).reshape(-1, cells)
        )
    return pa.array(
        [row.tobytes() for row in np.hstack(counts).astype(np.int8)], pa.binary()
    )


def _minhash_bands(texts: pa.Array, seed: int) -> pa.ListArray:
    """Runs are dealt into bins by hash, and a band joins the least of some bins. It is null if all those are empty."""
    characters = code_points(to_utf8_buffer(texts)[0].decode()).astype(np.uint64)
    text = segment_ids(lengths_to_bounds(pc.utf8_length(texts).to_numpy()))
    runs = np.full(
        max(0, len(characters) - _SHINGLE_LENGTH + 1), mix64(np.array([seed]))[0]
    )
    for shift in range(_SHINGLE_LENGTH):
        runs *= np.uint64(0x9E3779B97F4A7C15)
        runs += characters[shift : shift + len(runs)]
    whole = text[: len(runs)] == text[_SHINGLE_LENGTH - 1 :]
    hashes = mix64(runs[whole]).view(np.int64)

    bins = _MINHASH_BANDS * _MINHASHES_PER_BAND
    empty = np.iinfo(np.int64).max
    least = np.full(len(texts) * bins, empty)
    np.minimum.at(
        least,
        text[: len(runs)][whole] * bins + ((hashes & 0xFFFF) * bins >> 16),
        hashes,
    )
    least = least.reshape(-1, _MINHASHES_PER_BAND)
    bands = 0
    for part in least.T:
        bands = mix64(bands ^ part).view(np.int64)
    return to_list_array(
        pa.array(bands, mask=(least == empty).all(axis=1)),
        np.arange(len(texts) + 1) * _MINHASH_BANDS,
    )


def _colliding_bucket_entries(texts: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """The entries of the buckets that hold several texts. Most hold one, and no later step has to see those."""
    bands = texts.select("member", "copies", posexplode("bands").alias("band", "value"))
    list_of_band = xxhash64("band", "value").alias("list")
    entries = bands.where(col("value").isNotNull()).select(
        "member", "copies", list_of_band
    )
    sizes = entries.groupBy("list").count()
    lists, measured = scratch.save_measured(
        sizes.where(col("count") > 1).select("list"), count=F.count("*")
    )
    likely = BitmapFilter(lists, measured["count"]).passing(entries, col("list"))
    return scratch.save(
        skew_join(
            likely,
            hint_shuffle_if_large(lists, measured["count"]),
            ["list"],
            "left_semi",
        )
    )


def _with_bucket_representatives(entries: DataFrame) -> DataFrame:
    """The entries of the buckets that hold several classes, with the label of the largest as `head`."""
    sizes = entries.groupBy("list", "label").agg(F.sum("copies").alias("count"))
    heads = sizes.groupBy("list").agg(
        F.max(struct("count", "label"))["label"].alias("head"), F.count("*").alias("n")
    )
    return skew_join(entries, heads.where(col("n") > 1).drop("n"), ["list"])


def _index_representatives(shared: DataFrame) -> DataFrame:
    entries = _with_bucket_representatives(shared.withColumn("label", col("member")))
    return entries.withColumn("indexed", col("label") == col("head")).drop("head")


def _index_non_representatives(shared: DataFrame, classes: DataFrame) -> DataFrame:
    entries = _with_bucket_representatives(
        shared.join(classes.select("member", "label"), "member")
    )
    return entries.withColumn("indexed", col("label") != col("head")).drop("head")


def _find_candidate_pairs(
    tiles: pa.RecordBatch, tile: np.ndarray, max_edits: int, percent: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The pairs from different classes whose lengths and histograms allow so few edits."""
    lengths = tiles["length"].to_numpy()
    labels = tiles["label"].to_numpy()
    keys = (tile << 40) + lengths
    budgets = np.maximum(max_edits, lengths * percent // 100)
    histograms = np.frombuffer(
        b"".join(tiles["histogram"].to_pylist()), np.int8
    ).reshape(len(tiles), -1)
    probes = flagged_indices(tiles, "probes")
    indexed = flagged_indices(tiles, "indexed")
    by_length = indexed[np.argsort(keys[indexed])]
    # The longer text sets the budget, so the window reaches further up than down.
    gaps = (
        -budgets[probes],
        np.maximum(max_edits, lengths[probes] * percent // (100 - percent)) + 1,
    )
    first, beyond = (
        np.searchsorted(keys[by_length], keys[probes] + gap) for gap in gaps
    )
    for probe, place in iter_pair_batches(probes, first, beyond - first):
        entry = by_length[place]
        changes = np.abs(histograms[probe] - histograms[entry]).view(np.uint8)
        close = labels[probe] != labels[entry]
        budget = np.maximum(budgets[probe], budgets[entry])
        for length, cells in _HISTOGRAM_BINS.items():
            close &= changes[:, :cells].sum(axis=1) <= 2 * length * budget
            changes = changes[:, cells:]
        yield probe[close], entry[close]
