"""Check that large loads avoid broadcast joins. Keys compress so well that Spark would otherwise broadcast millions."""

import re

from tests.support import executed_plan, capture_write_plans
from touchline.feeds import MATCHES
from touchline.operators.keyed import lookup_join
from touchline.sources.warehouse import (
    ParquetWarehouse,
    read_table,
    create_working_copy,
)
from touchline.streaming.continuous_load import find_added_keys, load_batch
from touchline.tables import STAR_SCHEMA


def test_load_and_report_do_not_broadcast_existing_keys(spark, odd_dir, monkeypatch):
    warehouse = create_working_copy(spark, odd_dir, *STAR_SCHEMA)
    plans = capture_write_plans(monkeypatch)
    load_batch(MATCHES, read_table(spark, odd_dir, MATCHES.raw), warehouse)
    assert set(re.findall(r"(\w+Join) \[match_id.*LeftOuter", "".join(plans))) == {
        "SortMergeJoin"
    }
    assert "Broadcast" not in executed_plan(
        find_added_keys(ParquetWarehouse(spark, odd_dir), warehouse)
    )


def test_lookup_join_does_not_broadcast_large_batch_keys(spark):
    joined_df = lookup_join(
        spark.range(300_000),
        spark.range(400_000).selectExpr("id", "2 * id AS twice"),
        ["id"],
    )
    total_df = joined_df.groupBy().sum("twice")
    assert "Broadcast" not in executed_plan(total_df)
    assert total_df.first()[0] == 2 * sum(range(300_000))
