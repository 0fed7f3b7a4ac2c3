"""Test that write jobs are idempotent and produce the same rows on partitioned and unpartitioned tables."""

import pytest

from tests.support import assert_same_rows, run_reference_query, read_table_rows
from touchline.plans.maintenance.snapshot_upkeep import deduplicate_snapshots
from touchline.sources.warehouse import read_table, create_working_copy
from touchline.tables import (
    DIM_DATES,
    DIM_SCORERS,
    DIM_TEAMS,
    FACT_MATCHES,
    SNAPSHOT_TABLES,
    STANDINGS_SNAPSHOT,
)

PARTITION_COLUMNS = {
    DIM_TEAMS: ["founded"],
    DIM_DATES: ["year"],
    FACT_MATCHES: ["competition_id", "status"],
    STANDINGS_SNAPSHOT: ["competition_id"],
    DIM_SCORERS: ["loaded_at"],
}


@pytest.fixture(scope="module")
def partitioned_dir(spark, odd_dir, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("partitioned")
    for table, columns in PARTITION_COLUMNS.items():
        read_table(spark, odd_dir, table).write.partitionBy(columns).parquet(
            f"{output_dir}/{table.name}.parquet"
        )
    return str(output_dir)


def test_deduplication_is_independent_of_partitioning(spark, odd_dir, partitioned_dir):
    warehouse = create_working_copy(spark, partitioned_dir, *SNAPSHOT_TABLES)
    duplicates = run_reference_query(odd_dir, "snapshot_deduplicate")
    assert_same_rows(deduplicate_snapshots(warehouse), duplicates)
    assert deduplicate_snapshots(warehouse).isEmpty()
    for table in SNAPSHOT_TABLES:
        deleted_ids = {
            row["id"] for row in duplicates if row["table_name"] == table.name
        }
        assert_same_rows(
            warehouse.read(table),
            [
                row
                for row in read_table_rows(odd_dir, table)
                if row["id"] not in deleted_ids
            ],
        )
