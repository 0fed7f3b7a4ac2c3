from collections import Counter, defaultdict
from zlib import crc32

import pytest
from pyspark.sql.functions import col, desc, lit

from tests.llm.support import EDGE_CASE_ROWS, documents, read_column_by_id
from tests.support import assert_same_rows, collect_rows, settings, values
from touchline.llm.offsets import file_order
from touchline.llm.queries import shard_assignment
from touchline.llm.sharding import (
    find_moved_documents,
    assign_shard,
    with_shards,
    write_shards,
)


@pytest.fixture
def copies(spark):
    return spark.range(20_000).select(
        col("id").alias("doc_id"), lit("the same").alias("text")
    )


def assert_contiguous_slots(rows):
    slots_by_shard = defaultdict(list)
    for row in rows:
        slots_by_shard[row["shard"]].append(row["slot"])
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


def test_shard_sizes_match_weights_and_slots_are_contiguous(spark, copies):
    rows = collect_rows(
        with_shards(
            copies.unionByName(documents(spark, EDGE_CASE_ROWS).drop("source")),
            [1, 0, 2, 5],
        )
    )
    shares = {
        shard: count / len(rows)
        for shard, count in Counter(row["shard"] for row in rows).items()
    }
    assert shares == pytest.approx({0: 1 / 8, 2: 2 / 8, 3: 5 / 8}, abs=0.015)
    assert len({row["shard"] for row in rows if row["doc_id"] is None}) == 1
    assert_contiguous_slots(rows)


def test_resharding_moves_only_rows_of_added_or_removed_shards(copies):
    moved = collect_rows(find_moved_documents(copies, [1] * 8, [1] * 9))
    assert {row["new_shard"] for row in moved} == {8} and len(moved) == pytest.approx(
        20_000 / 9, rel=0.1
    )
    assert set(
        values(
            find_moved_documents(copies, [1, 1, 1], [1, 0, 1]), "old_shard", "new_shard"
        )
    ) == {(1, 0), (1, 2)}


def test_shards_and_slots_are_independent_of_partitioning(spark, copies):
    with settings(spark, {"spark.sql.shuffle.partitions": 37}):
        repartitioned_rows = collect_rows(with_shards(copies.repartition(5)))
    assert_same_rows(with_shards(copies), repartitioned_rows)


def test_written_shards_can_preserve_input_file_order(spark, copies, tmp_path):
    doc_id_desc = desc("doc_id")
    copies.repartitionByRange(5, doc_id_desc).sortWithinPartitions(
        doc_id_desc
    ).write.parquet(f"{tmp_path}/in")
    write_shards(
        with_shards(spark.read.parquet(f"{tmp_path}/in"), [1, 1], order=file_order()),
        f"{tmp_path}/out",
    )
    rows = collect_rows(spark.read.parquet(f"{tmp_path}/out").orderBy("shard", "slot"))
    assert len(rows) == 20_000 and rows == sorted(
        rows, key=lambda row: (row["shard"], -row["doc_id"])
    )
    assert_contiguous_slots(rows)


@pytest.mark.parametrize("weights", [[], [0], [1, -1], [float("nan")]])
def test_rejects_invalid_weights(spark, weights):
    with pytest.raises(ValueError):
        assign_shard(col("doc_id"), weights)


def test_shard_assignment_query(spark, sample_dir):
    rows = collect_rows(shard_assignment(spark, sample_dir))
    texts = read_column_by_id(sample_dir, "documents", "text")
    expected = {
        (doc_id, len(text.encode()) + 1, crc32(text.encode()), "key")
        for doc_id, text in texts.items()
    }
    assert set(values(rows, "doc_id", "size", "text_crc32", "law")) == expected
    assert {
        row["grown_shard"] for row in rows if row["grown_shard"] != row["shard"]
    } == {8}
    assert_contiguous_slots(rows)
