import random
from itertools import groupby

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, desc, expr, greatest, lit, spark_partition_id

from tests.support import assert_same_rows, settings
from touchline.operators import ordered
from touchline.operators.ordered import MAX_GROUP_ROWS, OrderedGroups


def reference_ordered_scan(rows):
    sorted_rows = sorted(
        rows, key=lambda row: (repr(row["key"]), -row["at"], row["id"])
    )
    for _, group_iter in groupby(sorted_rows, lambda row: row["key"]):
        group = list(group_iter)
        ids = [None, *(row["id"] for row in group), None]
        for row_number, row in enumerate(group, start=1):
            non_null_values = [
                window_row["sparse"]
                for window_row in group[:row_number]
                if window_row["sparse"] is not None
            ]
            yield row | {
                "number": row_number,
                "total": sum(ids[1 : row_number + 1]),
                "least": min(non_null_values, default=None),
                "before": ids[row_number - 1],
                "after": ids[row_number + 1],
                "known": non_null_values[-1] if non_null_values else None,
            }


@pytest.mark.parametrize("max_rows", [1000, 20, 1, 3])
def test_scan_matches_reference_for_any_slice_size(spark, max_rows):
    rng = random.Random(2)
    keys = ["hot"] * 150 + [None] * 40 + [""] * 21 + ["edge"] * 20 + ["single"]
    rows = [
        {
            "key": key,
            "at": rng.randrange(4),
            "id": id_,
            "sparse": rng.randrange(99) if rng.random() < 0.1 else None,
        }
        for id_, key in enumerate(rng.sample(keys, len(keys)))
    ]
    df = spark.createDataFrame(rows, "key string, at int, id int, sparse int")
    with settings(
        spark,
        {
            MAX_GROUP_ROWS: max_rows,
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        },
    ):
        result_df = OrderedGroups(["key"], sized_by=df).scan(
            df,
            [desc("at"), "id"],
            number=ordered.row_number(),
            total=ordered.running_sum("id"),
            least=ordered.running_min("sparse"),
            before=ordered.lag("id"),
            after=ordered.lead("id"),
            known=ordered.last_non_null("sparse"),
        )
        assert_same_rows(result_df, reference_ordered_scan(rows))


def test_large_group_is_split_across_partitions(spark):
    df = spark.range(20_000).withColumn("key", greatest("id", lit(15_000)))
    with settings(
        spark,
        {MAX_GROUP_ROWS: 200, "spark.sql.adaptive.coalescePartitions.enabled": "false"},
    ):
        result_df = OrderedGroups(["key"], sized_by=df).scan(
            df, ["id"], number=ordered.row_number()
        )
        by_partition = result_df.groupBy(spark_partition_id())
        partition_stats = by_partition.agg(
            count("*").alias("rows"), F.max("number").alias("last")
        ).collect()
    assert max(stats.last for stats in partition_stats) == 15_001
    assert max(stats.rows for stats in partition_stats) < 4_000


def test_only_large_groups_are_sliced_regardless_of_group_count(spark, monkeypatch):
    df = spark.range(7000).withColumn("key", expr("if(id < 6000, id % 2000, id)"))
    monkeypatch.setattr(
        OrderedGroups,
        "_scan_in_slices",
        lambda _, large_groups_df, *__, **___: large_groups_df.withColumn("n", lit(-1)),
    )
    with settings(spark, {MAX_GROUP_ROWS: 2}):
        result_df = OrderedGroups(["key"], sized_by=df).scan(
            df, ["id"], n=ordered.row_number()
        )
    assert dict(result_df.groupBy("n").count().collect()) == {-1: 6000, 1: 1000}
