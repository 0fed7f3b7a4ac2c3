from collections import Counter
from fractions import Fraction
from heapq import heappop, heappush
from math import ceil, floor

import pytest
from pyspark.sql.functions import lit

from tests.llm.support import documents
from tests.support import executed_plan, collect_rows, values
from touchline.llm.mixing import mix_sources, period_schedule


def make_corpus(spark, counts):
    sources = [source for source, count in counts.items() for _ in range(count)]
    return documents(
        spark,
        [
            (doc_id, "x" * (doc_id % 19), source)
            for doc_id, source in enumerate(sources)
        ],
    )


def mix_by_document_count(docs, weights=None, **options):
    return collect_rows(
        mix_sources(docs, weights, size=lit(1), block_size=1, **options).orderBy("slot")
    )


def reference_period_schedule(weights):
    shares = [Fraction(weight, sum(weights)) for weight in weights]
    turns = [0] * len(weights)
    for slot in range(sum(weights)):
        released = [
            lane
            for lane, share in enumerate(shares)
            if floor(turns[lane] / share) <= slot
        ]
        lane = min(released, key=lambda lane: ceil((turns[lane] + 1) / shares[lane]))
        yield slot, lane, turns[lane]
        turns[lane] += 1


@pytest.mark.parametrize(
    "weights", [[1], [3, 3, 3], [50, *[1] * 30], [7, 11, 13, 170, 2]]
)
def test_period_schedule_matches_earliest_deadline_first(spark, weights):
    schedule = values(period_schedule(spark, weights), "slot", "lane", "turn")
    assert sorted(schedule) == list(reference_period_schedule(weights))


def test_sources_stay_within_one_block_of_target_share(spark):
    weights = {"web": 12, "code": 3, None: 2, **dict.fromkeys("abcdefgh", 1)}
    rows = mix_by_document_count(
        make_corpus(spark, dict.fromkeys([*weights, "unwanted"], 60)),
        weights | {"absent": 5},
    )
    mixture = [row for row in rows if row["in_mixture"]]
    counts = Counter()
    assert len(rows) == 720 and [row["slot"] for row in mixture] == list(range(125))
    for row in mixture:
        counts[row["source"]] += 1
        assert (
            row["release"] <= row["slot"] < row["deadline"]
            and row["target_share"] == weights[row["source"]] / 25
        )
        assert all(
            abs(25 * counts[source] - weight * (row["slot"] + 1)) < 25
            for source, weight in weights.items()
        )
    assert {row["slot"] for row in rows if row["source"] == "unwanted"} == {None}


def test_small_source_is_repeated_up_to_max_epochs(spark):
    rows = mix_by_document_count(
        make_corpus(spark, {"large": 100, "small": 10}),
        {"large": 1, "small": 1},
        max_epochs=3,
    )
    counts = Counter((row["source"], row["epoch"]) for row in rows if row["in_mixture"])
    assert (
        counts
        == {("large", 0): 31, ("small", 0): 10, ("small", 1): 10, ("small", 2): 10}
        and len(rows) == 130
    )


def test_default_weights_downsample_only_dominant_source(spark):
    rows = mix_by_document_count(
        make_corpus(spark, {"hot": 700, "a": 150, "b": 100, "c": 49, "d": 1})
    )
    counts = Counter(row["source"] for row in rows if row["in_mixture"])
    assert counts == {"hot": 200, "a": 150, "b": 100, "c": 49, "d": 1} | {
        "hot": pytest.approx(200, abs=1)
    }


def reference_edf_schedule(blocks, shares):
    pending = sorted(
        (floor(block / shares[source]), source, block) for source, block in blocks
    )
    slot, released = 0, []
    while pending or released:
        slot = slot if released else pending[0][0]
        while pending and pending[0][0] <= slot:
            release, source, block = heappop(pending)
            heappush(
                released, (ceil((block + 1) / shares[source]), source, block, release)
            )
        deadline, source, block, release = heappop(released)
        yield (source, block), (release, slot, deadline)
        slot += 1


@pytest.mark.parametrize("unit, block_size", [(1, 1), (1, 16), (10**13, 10**13)])
def test_shares_are_exact_with_thousands_of_sources(spark, unit, block_size):
    counts = {f"site {rank}": max(1, 3000 // rank) for rank in range(1, 5001)}
    mean_size = round(sum(counts.values()) * unit / len(counts))
    capped_sizes = {
        source: min(count * unit, mean_size) for source, count in counts.items()
    }
    total_size = sum(capped_sizes.values())
    shares = {
        source: Fraction(size, total_size) for source, size in capped_sizes.items()
    }

    rows = collect_rows(
        mix_sources(make_corpus(spark, counts), size=lit(unit), block_size=block_size)
    )
    expected = dict(
        reference_edf_schedule({(row["source"], row["block"]) for row in rows}, shares)
    )
    assert Counter(row["source"] for row in rows) == counts
    assert {row["source"] for row in rows if row["in_mixture"]} == counts.keys()
    for row in rows:
        assert (row["release"], row["slot"], row["deadline"]) == expected[
            row["source"], row["block"]
        ]
        assert row["release"] <= row["slot"] < row["deadline"]
        assert row["target_share"] == pytest.approx(float(shares[row["source"]]))
        assert row["in_mixture"] == (
            row["block"] * block_size < capped_sizes[row["source"]]
        )


def test_source_much_smaller_than_block_size_stays_in_mixture(spark):
    large_docs = [(doc_id, "x" * 9999, "ab"[doc_id % 2]) for doc_id in range(40)]
    rows = collect_rows(
        mix_sources(documents(spark, [*large_docs, (40, "x", "tiny"), (41, "x", None)]))
    )
    assert {row["source"] for row in rows if row["in_mixture"]} == {
        "a",
        "b",
        "tiny",
        None,
    }
    assert all(
        row["target_share"] > 0 and row["release"] <= row["slot"] < row["deadline"]
        for row in rows
    )


def test_source_offsets_are_contiguous_and_plan_has_no_python_udfs(spark):
    mixed_df = mix_sources(
        make_corpus(spark, {"a": 300, "b": 100}), {"a": 2, "b": 1}, block_size=16
    )
    offsets = Counter()
    for row in collect_rows(mixed_df.orderBy("slot", "source_offset")):
        assert (row["source_offset"], row["block"]) == (
            offsets[row["source"]],
            offsets[row["source"]] // 16,
        )
        offsets[row["source"]] += len(row["text"]) + 1
    assert not any(
        node in executed_plan(mixed_df)
        for node in ("Python", "Arrow", "NestedLoop", "SinglePartition")
    )


@pytest.mark.parametrize("weights", [{"a": 0.5}, {"a": -1}, {"a": 10**6}])
def test_rejects_invalid_weights(spark, weights):
    with pytest.raises(ValueError):
        mix_sources(make_corpus(spark, {"a": 1}), weights)
