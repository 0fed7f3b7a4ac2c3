"""Test that streams match their SQL definitions despite late or duplicate responses and a crash and restart."""

import random

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import lit, replace

from tests.support import (
    assert_same_rows,
    index_by_key,
    run_reference_query,
    make_dataframe,
    outage,
    pull,
    make_raw_tables,
    settings,
    read_table_rows,
    utc,
    values,
    write_tables,
)
from touchline.feeds import FEEDS, MATCHES, SCORERS
from touchline.sources.responses import stream_feeds
from touchline.sources.warehouse import ParquetWarehouse, create_working_copy
from touchline.streaming import live_views, monitoring
from touchline.streaming.continuous_load import find_added_keys, start_loading
from touchline.streaming.runner import StreamTarget, await_all
from touchline.tables import DIM_SCORERS, STAR_SCHEMA


@pytest.fixture
def run_with_crash(spark, odd_dir, tmp_path, monkeypatch):
    """Return a runner that ingests responses in two random halves, with a write failure and restart in the second."""

    def run(start_streams, warehouse, failing_table):
        def write_raw_batch(batch_index):
            rows_by_table = {
                feed.raw: read_table_rows(odd_dir, feed.raw) for feed in FEEDS
            }
            for table, rows in rows_by_table.items():
                random.Random(table.name).shuffle(rows)
            write_tables(
                tmp_path / "raw",
                {table: rows[batch_index::2] for table, rows in rows_by_table.items()},
            )

        def process_available_data():
            await_all(
                start_streams(
                    stream_feeds(spark, str(tmp_path / "raw")), StreamTarget(warehouse)
                )
            )

        write_raw_batch(0)
        process_available_data()
        write_raw_batch(1)
        with outage(monkeypatch, failing_table), pytest.raises(
            StreamingQueryException, match="Outage"
        ):
            process_available_data()
        process_available_data()

    return run


def assert_matches_sql(df, input_dir, query_name):
    expected = run_reference_query(input_dir, query_name)
    assert_same_rows(df.select(*expected[0]), expected)


def test_match_states(run_with_crash, warehouse, odd_dir):
    table = live_views.MATCH_STATES
    run_with_crash(
        lambda feeds, target: [
            live_views.start_match_states_stream(feeds[MATCHES], target)
        ],
        warehouse,
        table,
    )
    assert_matches_sql(warehouse.read(table), odd_dir, "stream_match_state")


def test_live_standings(run_with_crash, warehouse, odd_dir):
    table = live_views.LIVE_TOTALS.totals
    run_with_crash(
        lambda feeds, target: [
            live_views.start_live_standings_stream(feeds[MATCHES], target)
        ],
        warehouse,
        table,
    )
    assert_matches_sql(
        live_views.read_live_standings(warehouse), odd_dir, "stream_live_table"
    )


def test_live_scorers(run_with_crash, warehouse, odd_dir):
    table = live_views.LIVE_SCORERS
    run_with_crash(
        lambda feeds, target: [
            live_views.start_live_scorers_stream(feeds[SCORERS], target)
        ],
        warehouse,
        table,
    )
    assert_matches_sql(warehouse.read(table), odd_dir, "stream_live_scorers")


@pytest.mark.parametrize(
    ("step", "feed", "table"),
    [
        (live_views.merge_match_states, MATCHES, live_views.MATCH_STATES),
        (live_views.LIVE_TOTALS.apply, MATCHES, live_views.LIVE_TOTALS.totals),
        (live_views.replace_scorer_lists, SCORERS, live_views.LIVE_SCORERS),
    ],
    ids=["match states", "live tables", "live scorers"],
)
def test_micro_batch_rewrites_only_affected_files(spark, warehouse, step, feed, table):
    def make_batch(ids, run_at):
        return make_dataframe(
            spark, feed.raw, [pull(id_, f"C{id_}", run_at)[feed] for id_ in ids]
        )

    # Disable AQE partition coalescing, or these small tables would each be written as a single file.
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        step(make_batch(range(1, 9), "2025-03-01"), warehouse)
        version = warehouse.version(table)
        files = set(warehouse.read(table).inputFiles())
        step(make_batch(range(1, 9), "2025-03-01"), warehouse)
        assert warehouse.version(table) == version

        corrected_body = replace("body", lit('"away": 0'), lit('"away": 2'))
        step(
            make_batch([4], "2025-03-02").withColumn("body", corrected_body), warehouse
        )
    assert len(files) == 8 and len(files - set(warehouse.read(table).inputFiles())) == 1


def test_feed_health(run_with_crash, warehouse, odd_dir):
    table = monitoring.FEED_HEALTH
    run_with_crash(
        lambda feeds, target: [monitoring.start_feed_health_stream(feeds, target)],
        warehouse,
        table,
    )
    assert_matches_sql(warehouse.read(table), odd_dir, "stream_feed_health")


def test_feed_health_deduplicates_responses_across_micro_batches(
    spark, warehouse, tmp_path
):
    for run_at in ("2025-03-01 06:59:59", "2020-01-01 00:00", "2025-03-01 06:59:59"):
        raw_dir = write_tables(tmp_path / "raw", make_raw_tables(pull(1, "A", run_at)))
    await_all(
        [
            monitoring.start_feed_health_stream(
                stream_feeds(spark, raw_dir, files_per_batch=1), StreamTarget(warehouse)
            )
        ]
    )
    hourly_counts = values(
        warehouse.read(monitoring.FEED_HEALTH).where("dataset = 'teams'"),
        "window_start",
        "responses",
    )
    assert hourly_counts == [(utc("2020-01-01 00:00"), 1), (utc("2025-03-01 06:00"), 1)]


def test_pull_states(run_with_crash, warehouse, odd_dir):
    table = monitoring.PULL_STATES
    run_with_crash(
        lambda feeds, target: [monitoring.start_pull_states_stream(feeds, target)],
        warehouse,
        table,
    )
    assert_matches_sql(warehouse.read(table), odd_dir, "stream_pull_assembly")


def test_continuous_load_inserts_unique_keys_and_complete_snapshots(
    spark, run_with_crash, odd_dir
):
    warehouse = create_working_copy(spark, odd_dir, *STAR_SCHEMA)
    run_with_crash(start_loading, warehouse, DIM_SCORERS)

    assert_matches_sql(
        find_added_keys(ParquetWarehouse(spark, odd_dir), warehouse),
        odd_dir,
        "stream_warehouse_load",
    )
    rows_by_table = {
        table: index_by_key(warehouse.read(table), *table.key) for table in STAR_SCHEMA
    }
    existing_ids = {row["id"] for row in read_table_rows(odd_dir, DIM_SCORERS)}
    inserted_rows = [
        row
        for id_, row in rows_by_table[DIM_SCORERS].items()
        if id_ not in existing_ids
    ]
    source_rows = run_reference_query(odd_dir, "valid_scorers")

    def select_players(rows, **filters):
        matching_rows = [
            row
            for row in rows
            if filters.items() <= {**row, "day": row["loaded_at"].date()}.items()
        ]
        return values(matching_rows, "competition_id", "loaded_at", "player_id")

    assert select_players(inserted_rows, competition_id=None) == select_players(
        source_rows, competition_id=None
    )
    pulls = set(values(source_rows, "competition_code", "loaded_at"))
    source_snapshots = [
        select_players(source_rows, competition_code=code, loaded_at=loaded_at)
        for code, loaded_at in pulls
    ]
    for competition_id, loaded_at in set(
        values(inserted_rows, "competition_id", "loaded_at")
    ):
        assert (
            competition_id is None
            or select_players(
                inserted_rows, competition_id=competition_id, day=loaded_at.date()
            )
            in source_snapshots
        )
