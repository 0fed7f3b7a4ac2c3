from collections import Counter, defaultdict

import pytest

from tests.brute_force import load_pull_by_pull
from tests.support import (
    Outage,
    assert_same_rows,
    assert_same_tables,
    index_by_key,
    outage,
    pull,
    make_raw_tables,
    values,
    write_tables,
)
from touchline.feeds import MATCHES, SCORERS, TEAMS
from touchline.operators.incremental import reservations_of
from touchline.plans.loading import whole_load
from touchline.plans.loading.whole_load import (
    QUARANTINED_PULLS,
    OnFailure,
    load_warehouse,
)
from touchline.sources.responses import read_feeds
from touchline.sources.warehouse import create_scratch_warehouse, create_working_copy
from touchline.tables import DIM_DATES, DIM_SCORERS, STAR_SCHEMA

ADDED_COUNT_COLUMNS = [
    "teams_added",
    "matches_added",
    "standings_added",
    "scorers_added",
    "dates_added",
]


def totals(report, count_column, outcome, codes=()):
    rows_by_code = defaultdict(list, {code: [] for code in codes})
    for row in report:
        rows_by_code[row["competition_code"]].append(row)
    return [
        {
            "competition_code": code,
            "pulls": len(rows),
            count_column: sum(row["outcome"] == outcome for row in rows),
        }
        | {name: sum(row[name] for row in rows) for name in ADDED_COUNT_COLUMNS}
        for code, rows in rows_by_code.items()
    ]


def test_load_report_matches_sequential_load(spark, data_dir):
    expected, _ = load_pull_by_pull(data_dir, stop_run=True)
    assert {row["outcome"] for row in expected} == {"loaded", "failed", "skipped"}
    assert_same_rows(whole_load.warehouse_load(spark, data_dir), expected)


@pytest.mark.parametrize("on_failure", [OnFailure.STOP_RUN, OnFailure.PASS_OVER])
def test_load_in_list_order_matches_sequential_load(spark, odd_dir, on_failure):
    codes = ["pl", "PL", "", "BL1"]
    warehouse = create_working_copy(spark, odd_dir, *STAR_SCHEMA)
    report, tables = load_pull_by_pull(
        odd_dir, stop_run=on_failure is OnFailure.STOP_RUN, competitions=codes
    )
    assert_same_rows(
        load_warehouse(read_feeds(spark, odd_dir), warehouse, codes, on_failure).drop(
            "reason"
        ),
        report,
    )
    assert_same_tables(warehouse, tables)


def test_isolated_load_totals(spark, data_dir):
    report, _ = load_pull_by_pull(data_dir, stop_run=False)
    assert_same_rows(
        whole_load.warehouse_load_isolated(spark, data_dir),
        totals(report, "quarantined", "failed"),
    )


def test_selected_load_starts_empty_and_reports_codes_without_pulls(spark, data_dir):
    codes = ["PL", "PD", "BL1", "NONE"]
    report, _ = load_pull_by_pull(
        data_dir, stop_run=False, competitions=codes, start_empty=True
    )
    expected = totals(report, "passed", "loaded", codes)
    assert_same_rows(
        whole_load.warehouse_load_selected(spark, data_dir, codes), expected
    )


def test_restarted_load_matches_uninterrupted_load(spark, odd_dir):
    _, tables = load_pull_by_pull(odd_dir, stop_run=False)
    counts = Counter(
        (table.name, None if table is DIM_DATES else row["loaded_at"].date())
        for table in tables
        for row in tables[table]
    )
    expected = [
        {"table_name": name, "load_date": day, "row_count": count, "key_count": count}
        for (name, day), count in counts.items()
    ]
    assert_same_rows(whole_load.warehouse_load_restart(spark, odd_dir), expected)


@pytest.mark.parametrize(
    "failing", [DIM_SCORERS, reservations_of(DIM_SCORERS)], ids=lambda table: table.name
)
def test_load_recovers_from_failed_write_with_null_competition_ids(
    spark, warehouse, tmp_path, monkeypatch, failing
):
    pulls = [
        pull(1, "A", competition_id=None),
        pull(2, "B", competition_id=None),
        pull(3, "C"),
    ]
    raw_dir = write_tables(tmp_path / "raw", make_raw_tables(*pulls))
    with outage(monkeypatch, failing), pytest.raises(Outage):
        load_warehouse(read_feeds(spark, raw_dir), warehouse)
    # The date dimension is written last, so the failed attempt never reached it.
    assert warehouse.read(DIM_DATES).isEmpty()

    assert (
        values(
            load_warehouse(read_feeds(spark, raw_dir), warehouse), *ADDED_COUNT_COLUMNS
        )
        == [(0, 0, 0, 1, 1)] * 3
    )
    assert (
        values(
            load_warehouse(read_feeds(spark, raw_dir), warehouse), *ADDED_COUNT_COLUMNS
        )
        == [(0, 0, 0, 0, 0)] * 3
    )
    assert_same_tables(
        warehouse, load_pull_by_pull(raw_dir, stop_run=True, start_empty=True)[1]
    )


def test_quarantine_stores_each_body_of_failed_pull_once_with_reason(
    spark, warehouse, tmp_path
):
    invalid_pull = pull(2, "B")
    # The malformed body is synthetic test data.
    invalid_pull[TEAMS]["body"] = "<html>"
    del invalid_pull[SCORERS]
    raw_dir = write_tables(
        tmp_path / "raw", make_raw_tables(pull(1, "A"), invalid_pull, invalid_pull)
    )
    for _ in range(2):
        load_warehouse(
            read_feeds(spark, raw_dir), warehouse, on_failure=OnFailure.QUARANTINE
        )

    quarantined = index_by_key(
        warehouse.read(QUARANTINED_PULLS), "competition_code", "dataset"
    )
    assert set(quarantined) == {("B", "teams"), ("B", "matches"), ("B", "standings")}
    assert quarantined["B", "matches"]["body"] == invalid_pull[MATCHES]["body"]
    assert {row["reason"] for row in quarantined.values()} == {
        "teams: not_object, scorers: no_response"
    }


def test_spark_job_count_does_not_grow_with_competition_count(spark, tmp_path):
    def count_load_jobs(num_competitions):
        pulls = [pull(i + 1, f"C{i}") for i in range(num_competitions)]
        raw_dir = write_tables(
            tmp_path / str(num_competitions), make_raw_tables(*pulls)
        )
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", raw_dir)
        load_warehouse(read_feeds(spark, raw_dir), create_scratch_warehouse(spark))
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
        return len(spark.sparkContext.statusTracker().getJobIdsForGroup(raw_dir))

    assert 0 < count_load_jobs(30) <= 1.1 * count_load_jobs(3)
