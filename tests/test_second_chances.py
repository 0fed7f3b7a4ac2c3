"""Test rejection of rows that exceed length limits and replay of quarantined pulls after redelivery."""

import json

import pytest

from tests.brute_force import load_with_length_limits, replay_pull_by_pull
from tests.support import (
    Outage,
    assert_same_rows,
    assert_same_tables,
    outage,
    pull,
    make_raw_tables,
    utc,
    values,
    write_tables,
)
from touchline.cli import main
from touchline.feeds import PULL_KEY, REDELIVERIES, SCORERS
from touchline.plans.loading.rejects import (
    REJECTED_ROWS,
    ConstrainedWarehouse,
    load_with_rejects,
)
from touchline.plans.loading.replay import replay_quarantine
from touchline.plans.loading.whole_load import (
    QUARANTINED_PULLS,
    OnFailure,
    load_warehouse,
)
from touchline.sources.responses import read_feeds
from touchline.sources.warehouse import read_table, create_working_copy
from touchline.tables import STAR_SCHEMA


def test_load_with_rejects_matches_sequential_reference(spark, data_dir):
    expected, expected_tables = load_with_length_limits(data_dir)
    warehouse = ConstrainedWarehouse(create_working_copy(spark, data_dir, *STAR_SCHEMA))
    assert_same_rows(
        load_with_rejects(read_feeds(spark, data_dir), warehouse).by_table, expected
    )
    assert_same_tables(warehouse, expected_tables)
    assert (
        warehouse.read(REJECTED_ROWS).count()
        == sum(row["rejected"] for row in expected)
        > 0
    )


def test_replay_matches_sequential_reference_and_is_idempotent(
    spark, data_dir, tmp_path
):
    expected, expected_tables = replay_pull_by_pull(data_dir, tmp_path)
    still_quarantined = [row for row in expected if not row["released_at"]]
    assert 0 < len(still_quarantined) < len(expected)
    warehouse = create_working_copy(spark, data_dir, *STAR_SCHEMA)
    load_warehouse(
        read_feeds(spark, data_dir), warehouse, on_failure=OnFailure.QUARANTINE
    )
    for expected_report in (expected, still_quarantined):
        assert_same_rows(
            replay_quarantine(read_table(spark, data_dir, REDELIVERIES), warehouse),
            expected_report,
        )
        assert_same_tables(warehouse, expected_tables)
        assert set(values(warehouse.read(QUARANTINED_PULLS), *PULL_KEY)) == set(
            values(still_quarantined, *PULL_KEY)
        )


def test_replay_retry_after_failed_quarantine_release_adds_no_duplicates(
    spark, warehouse, tmp_path, monkeypatch
):
    incomplete_pull = pull(1, "A", competition_id=None)
    redelivery = incomplete_pull.pop(SCORERS) | {
        "dataset": "scorers",
        "delivered_at": utc("2025-03-02"),
    }
    source_dir = write_tables(
        tmp_path / "raw",
        {**make_raw_tables(incomplete_pull), REDELIVERIES: [redelivery]},
    )
    path_args = ["--source", source_dir, "--target", warehouse.root]
    assert (
        main(
            ["load", *path_args, "--on-failure", "quarantine", "--reject-long-text"],
            spark,
        )
        == 1
    )
    with outage(monkeypatch, QUARANTINED_PULLS), pytest.raises(Outage):
        main(["replay", *path_args], spark)
    assert main(["replay", *path_args], spark) == 0
    assert [
        warehouse.read(table).count() for table in (*STAR_SCHEMA, QUARANTINED_PULLS)
    ] == [1, 1, 1, 2, 1, 0]
