"""Helpers for building test tables and comparing results. All teams, people and response bodies are synthetic."""

import json
from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from datetime import datetime, timezone
from pathlib import Path
from uuid import uuid4

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, DataFrameWriter
from pyspark.sql.pandas.types import to_arrow_schema

from touchline.catalog import jobs
from touchline.feeds import (
    FEEDS,
    MATCHES,
    RAW_LOOKUPS,
    REDELIVERIES,
    SCORERS,
    STANDINGS,
    TEAMS,
)
from touchline.sources.warehouse import ParquetWarehouse
from touchline.sql_definitions import get_sql_definitions
from touchline.tables import STAR_SCHEMA

ALL_TABLES = (*(feed.raw for feed in FEEDS), RAW_LOOKUPS, REDELIVERIES, *STAR_SCHEMA)


def utc(text):
    return datetime.fromisoformat(text).replace(tzinfo=timezone.utc)


def make_response(body, code="AAA", run_at="2025-03-01 06:00", **columns):
    text = body if body is None or isinstance(body, str) else json.dumps(body)
    return {"competition_code": code, "run_at": utc(run_at), "body": text, **columns}


def match_entry(match_id, home=1, away=2, score=(1, 0), **overrides):
    return {
        "id": match_id,
        "season": {"id": 5},
        "utcDate": "2025-02-22T15:00:00Z",
        "status": "FINISHED",
        "homeTeam": {"id": home},
        "awayTeam": {"id": away},
        "score": {"fullTime": {"home": score[0], "away": score[1]}},
        **overrides,
    }


def make_match_response(*entries, competition_id=9, **columns):
    return make_response(
        {"competition": {"id": competition_id}, "matches": list(entries)}, **columns
    )


def make_match_row(
    match_id, home=1, away=2, score=(1, 0), kickoff="2025-02-22 15:00", **columns
):
    return {
        "match_id": match_id,
        "competition_id": 9,
        "season_id": 5,
        "status": "FINISHED",
        "home_team_id": home,
        "away_team_id": away,
        "home_score_fulltime": score[0],
        "away_score_fulltime": score[1],
        "match_timestamp": utc(kickoff),
        "match_date": utc(kickoff).date(),
        "loaded_at": utc("2025-02-25"),
        **columns,
    }


def pull(base_id, code, run_at="2025-03-01 06:00", competition_id="own"):
    """Return a valid response for each of the four feeds, with IDs derived from `base_id`."""
    competition = {"id": base_id if competition_id == "own" else competition_id}
    table = [{"team": {"id": base_id}}, {"team": {"id": base_id + 100}}]
    bodies = {
        TEAMS: {"teams": [{"id": base_id, "name": f"Club {base_id}"}]},
        MATCHES: {
            "competition": competition,
            "matches": [match_entry(base_id, utcDate=f"2025-01-{base_id:02d}")],
        },
        STANDINGS: {"competition": competition, "standings": [{"table": table}]},
        SCORERS: {"competition": competition, "scorers": [{"player": {"id": base_id}}]},
    }
    return {feed: make_response(body, code, run_at) for feed, body in bodies.items()}


def make_raw_tables(*pulls):
    return {
        feed.raw: [responses[feed] for responses in pulls if feed in responses]
        for feed in FEEDS
    }


def make_arrow_table(table, rows):
    return pa.Table.from_pylist(list(rows), to_arrow_schema(table.schema))


def make_dataframe(spark, table, rows):
    return spark.createDataFrame(make_arrow_table(table, rows), table.schema)


def write_tables(data_dir, rows_by_table):
    """Append one Parquet file to each given table in `data_dir`."""
    for table, rows in rows_by_table.items():
        path = Path(data_dir) / f"{table.name}.parquet"
        path.mkdir(parents=True, exist_ok=True)
        pq.write_table(make_arrow_table(table, rows), path / f"{uuid4().hex}.parquet")
    return str(data_dir)


def save_files(base_dir, files):
    for name, text in files.items():
        (base_dir / name).parent.mkdir(parents=True, exist_ok=True)
        (base_dir / name).write_text(text)


def read_table_rows(data_dir, table):
    return pq.read_table(Path(data_dir) / f"{table.name}.parquet").to_pylist()


def collect_rows(result):
    return (
        result.toArrow().to_pylist() if isinstance(result, DataFrame) else list(result)
    )


def index_by_key(result, *key):
    rows = collect_rows(result)
    rows_by_key = {
        tuple(row[name] for name in key) if len(key) > 1 else row[key[0]]: row
        for row in rows
    }
    assert len(rows_by_key) == len(rows), f"{key} is not unique"
    return rows_by_key


def values(result, *columns):
    """Return the given columns as one tuple per row, in a deterministic order."""
    return sorted(
        (tuple(row[name] for name in columns) for row in collect_rows(result)), key=repr
    )


def run_selected_jobs(request, spark, data_dir):
    """Run the job in the `name` parameter of each selected test that uses this fixture; return futures by name.

    Query planning dominates the runtime on small tables, so running the jobs concurrently is much faster.
    """
    tests = [test for test in request.session.items if test.module is request.module]
    names = sorted(
        {
            test.callspec.params["name"]
            for test in tests
            if request.fixturename in test.fixturenames
        }
    )
    jobs_by_name = jobs()
    with ThreadPoolExecutor(max_workers=6) as pool:
        return {
            name: pool.submit(
                lambda job: job(spark, data_dir).toArrow(), jobs_by_name[name]
            )
            for name in names
        }


def run_sql(data_dir, statement):
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for table in ALL_TABLES:
            path = Path(data_dir) / f"{table.name}.parquet"
            if path.exists():
                connection.read_parquet(
                    str(path / "*.parquet" if path.is_dir() else path)
                ).create_view(table.name)
        return connection.sql(statement).to_arrow_table()


def run_reference_query(data_dir, name):
    return run_sql(data_dir, get_sql_definitions()[name]).to_pylist()


def assert_same_rows(actual, expected):
    """Assert that the rows match in any order, counting duplicates and rounding floats to nine decimal places."""

    def normalize(value):
        return round(value + 1e-12, 9) if isinstance(value, float) else value

    def count_occurrences(result):
        return Counter(
            tuple((name, normalize(row[name])) for name in sorted(row))
            for row in collect_rows(result)
        )

    actual_counts = count_occurrences(actual)
    expected_counts = count_occurrences(expected)
    unexpected = list(actual_counts - expected_counts)[:3]
    missing = list(expected_counts - actual_counts)[:3]
    assert (
        not unexpected and not missing
    ), f"unexpected: {unexpected}\nmissing: {missing}"


def without_ids(rows):
    return [{**row, "id": None} for row in rows]


def assert_same_tables(warehouse, expected):
    for table in STAR_SCHEMA:
        stored = index_by_key(warehouse.read(table), *table.key)
        assert_same_rows(without_ids(stored.values()), without_ids(expected[table]))
        assert all(
            stored[row["id"]] == row
            for row in expected[table]
            if row.get("id") is not None
        )


def executed_plan(df):
    """Execute the DataFrame and return its final physical plan, after adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def capture_write_plans(monkeypatch):
    """Return a list that collects the physical plan of every subsequent Parquet write."""
    plans = []
    original_parquet = DataFrameWriter.parquet

    def capture_plan_and_write(writer, *args, **options):
        plans.append(writer._df._jdf.queryExecution().executedPlan().toString())
        original_parquet(writer, *args, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    return plans


@contextmanager
def settings(spark, changed):
    original_conf = {name: spark.conf.get(name, None) for name in changed}
    for name, value in changed.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


class Outage(Exception):
    pass


@contextmanager
def outage(monkeypatch, table):
    """Make every write to `table` fail after its Parquet files are written but before they are published."""
    original_publish = ParquetWarehouse._publish

    def fail_for_table(warehouse, target, *args, **kwargs):
        if target.name == table.name:
            raise Outage(table.name)
        return original_publish(warehouse, target, *args, **kwargs)

    with monkeypatch.context() as patch:
        patch.setattr(ParquetWarehouse, "_publish", fail_for_table)
        yield
