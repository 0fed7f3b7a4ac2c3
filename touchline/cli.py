"""The command line: `python -m touchline <command>`, or `spark-submit touchline/__main__.py <command>`."""

from __future__ import annotations

import inspect
import logging
import os
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc, isnotnull

from touchline.catalog import jobs
from touchline.feeds import (
    DEFAULT_COMPETITIONS,
    FEEDS,
    MATCHES,
    RAW_LOOKUPS,
    REDELIVERIES,
    SCORERS,
    TEAMS,
)
from touchline.operators.incremental import reservations_of
from touchline.plans.dashboard.refresh import refresh_extracts
from touchline.plans.dashboard.selection import resolve_competition_ids
from touchline.plans.dashboard.star_export import publish_star_schema
from touchline.plans.loading.rejects import REJECTED_ROWS, load_with_rejects
from touchline.plans.loading.replay import replay_quarantine
from touchline.plans.loading.setup import set_up
from touchline.plans.loading.whole_load import (
    QUARANTINED_PULLS,
    OnFailure,
    all_runs_ok,
    load_warehouse,
    summarize_by_outcome,
)
from touchline.plans.maintenance.inferred_members import repair_dimensions
from touchline.plans.maintenance.layout import compact
from touchline.plans.maintenance.league_totals import STORED_TOTALS
from touchline.plans.maintenance.snapshot_upkeep import deduplicate_snapshots
from touchline.plans.maintenance.upserts import (
    merge_matches,
    merge_team_details,
    reload_seasons,
)
from touchline.session import build_session
from touchline.sources.database import ConnectionSettings, DatabaseWarehouse
from touchline.sources.landing import read_landing
from touchline.sources.responses import stream_feeds
from touchline.sources.saved_documents import read_documents
from touchline.sources.scratch import clear_scratch
from touchline.sources.service import Service, ingest_lookups, ingest_competitions
from touchline.sources.warehouse import ParquetWarehouse, Warehouse, read_table
from touchline.streaming import continuous_load, live_views, monitoring
from touchline.streaming.runner import StreamTarget, await_all
from touchline.tables import SNAPSHOT_TABLES, STAR_SCHEMA

# Each way in which responses may lie in a source folder, with its reader.
_READERS_BY_LAYOUT = {
    "tables": lambda spark, folder, feed, competitions: read_table(
        spark, folder, feed.raw
    ),
    "landing": read_landing,
    "documents": read_documents,
}

# Each kind of update, with the raw table that feeds it.
_UPDATES = {
    "matches": (merge_matches, MATCHES.raw),
    "matches-and-totals": (STORED_TOTALS.apply, MATCHES.raw),
    "past-seasons": (reload_seasons, MATCHES.raw),
    "team-details": (merge_team_details, RAW_LOOKUPS),
}

_STREAMS = {
    "load": continuous_load.start_loading,
    "match-states": lambda feeds, target: [
        live_views.start_match_states_stream(feeds[MATCHES], target)
    ],
    "live-tables": lambda feeds, target: [
        live_views.start_live_standings_stream(feeds[MATCHES], target)
    ],
    "live-scorers": lambda feeds, target: [
        live_views.start_live_scorers_stream(feeds[SCORERS], target)
    ],
    "feed-health": lambda feeds, target: [
        monitoring.start_feed_health_stream(feeds, target)
    ],
    "pull-assembly": lambda feeds, target: [
        monitoring.start_pull_states_stream(feeds, target)
    ],
}

# The options that only some jobs take, each with what serves in its place for the others.
_OPTIONS_BY_PARAMETER = {"target": "--output", "competitions": "--where"}

_RESERVATION_TABLES = tuple(map(reservations_of, SNAPSHOT_TABLES))

# The tables to which every load, update or batch adds files.
_COMPACTABLE_TABLES = (
    *STAR_SCHEMA,
    *_RESERVATION_TABLES,
    QUARANTINED_PULLS,
    REJECTED_ROWS,
    STORED_TOTALS.totals,
    live_views.MATCH_STATES,
    live_views.LIVE_RESULTS,
    live_views.LIVE_TOTALS.totals,
    live_views.LIVE_SCORERS,
    monitoring.FEED_HEALTH,
    monitoring.PULL_STATES,
)


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command and return its exit code. A session that it starts itself is cleared of intermediate tables."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("touchline").setLevel(logging.INFO)
    if args.command is _list:
        return _list(args)
    if spark:
        return args.command(spark, args) or 0

    spark = build_session(settings=dict(args.conf))
    try:
        return args.command(spark, args) or 0
    finally:
        clear_scratch(spark)


def _fetch(spark: SparkSession, args: Namespace) -> None:
    """Ask the service for one run and land its answers. The token is taken from FOOTBALL_API_KEY."""
    now = datetime.now(timezone.utc)
    if args.lookups:
        ingest_lookups(spark, _create_service(args), args.source, args.lookups, now)
    else:
        ingest_competitions(
            spark,
            _create_service(args),
            args.source,
            args.competitions,
            now,
            args.season,
        )


def _setup(spark: SparkSession, args: Namespace) -> None:
    """Create the star schema's missing tables, and copy the rows of another warehouse if one is given."""
    target = _warehouse(spark, args)
    source = ParquetWarehouse(spark, args.copy_from) if args.copy_from else None
    if args.with_limits:
        if not args.database:
            raise SystemExit(
                "Only a database has columns of limited length; use load --reject-long-text"
            )
        for table in STAR_SCHEMA:
            target.create(table, with_limits=True)
    set_up(target, source, (*STAR_SCHEMA, *_RESERVATION_TABLES))
    if isinstance(target, DatabaseWarehouse):
        for table in STAR_SCHEMA:
            target.create_indexes(table)


def _load(spark: SparkSession, args: Namespace) -> int:
    """Check and load landed responses. The exit code is 1 if a run had a failing pull."""
    read = _READERS_BY_LAYOUT[args.layout]
    responses = {
        feed: _filter_since(
            read(spark, args.source, feed, args.competitions), args.since
        )
        for feed in FEEDS
    }
    load = (
        responses,
        _warehouse(spark, args),
        args.competitions,
        OnFailure(args.on_failure),
    )
    report = (
        load_with_rejects(*load).by_pull
        if args.reject_long_text
        else load_warehouse(*load)
    )
    if args.report:
        report.write.parquet(args.report, mode="append")
    summarize_by_outcome(report).show()
    if all_runs_ok(report):
        return 0
    failures = report.where(col("outcome") == "failed").select(
        "run_at", "competition_code", "reason"
    )
    failures.orderBy(desc("run_at"), "competition_code").show(truncate=False)
    return 1


def _sync(spark: SparkSession, args: Namespace) -> int:
    """Fetch one run and load it: the daily job. The exit code is 1 if a pull failed."""
    now = datetime.now(timezone.utc)
    ingest_competitions(
        spark, _create_service(args), args.source, args.competitions, now
    )
    return _load(spark, Namespace(**vars(args), layout="tables", since=now))


def _replay(spark: SparkSession, args: Namespace) -> None:
    """Load the quarantined pulls that redelivered responses have made whole."""
    report = replay_quarantine(
        read_table(spark, args.source, REDELIVERIES), _warehouse(spark, args)
    )
    report.groupBy(isnotnull("released_at").alias("released")).count().show()


def _update(spark: SparkSession, args: Namespace) -> None:
    """Correct stored matches or teams from newer responses."""
    update, raw_table = _UPDATES[args.kind]
    update(
        _filter_since(read_table(spark, args.source, raw_table), args.since),
        ParquetWarehouse(spark, args.target),
    )


def _deduplicate(spark: SparkSession, args: Namespace) -> None:
    """Remove repeated loads and rows from the snapshot tables."""
    deduplicate_snapshots(ParquetWarehouse(spark, args.target)).groupBy(
        "table_name", "reason"
    ).count().show()


def _repair(spark: SparkSession, args: Namespace) -> None:
    """Add the teams and dates that facts refer to but the dimensions lack."""
    responses = read_table(spark, args.source, TEAMS.raw) if args.source else None
    repair_dimensions(_warehouse(spark, args), responses).groupBy(
        "table_name", "origin"
    ).count().show()


def _compact(spark: SparkSession, args: Namespace) -> None:
    """Rewrite a warehouse's tables as few, sorted files. Stop its streams first."""
    compact(ParquetWarehouse(spark, args.target), _COMPACTABLE_TABLES).show(
        truncate=False
    )


def _stream(spark: SparkSession, args: Namespace) -> None:
    """Follow the raw tables from where the last run ended."""
    feeds = stream_feeds(spark, args.source, args.files_per_batch)
    target = StreamTarget(ParquetWarehouse(spark, args.target), args.interval)
    await_all(
        [
            query
            for name in dict.fromkeys(args.streams)
            for query in _STREAMS[name](feeds, target)
        ]
    )


def _refresh(spark: SparkSession, args: Namespace) -> None:
    """Publish the dashboard's extracts from a warehouse."""
    ids = resolve_competition_ids(spark, args.source or args.target, args.competitions)
    refresh_extracts(_warehouse(spark, args), args.extracts, ids)


def _publish(spark: SparkSession, args: Namespace) -> None:
    """Publish the star schema as plain Parquet tables at fixed paths."""
    publish_star_schema(_warehouse(spark, args), args.to)


def _run(spark: SparkSession, args: Namespace) -> None:
    """Run one of the listed jobs on a folder, which it leaves unchanged."""
    job = jobs()[args.job]
    options = {
        name: getattr(args, name)
        for name in _OPTIONS_BY_PARAMETER
        if getattr(args, name)
    }
    for name in options.keys() - inspect.signature(job).parameters.keys():
        raise SystemExit(
            f"{args.job} takes no --{name}; use {_OPTIONS_BY_PARAMETER[name]} on its result"
        )
    result = job(spark, args.data, **options).where(args.where)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(truncate=False)


def _list(args: Namespace) -> int:
    """List the jobs that `run` accepts, or describe one of them."""
    if args.job:
        print(inspect.getdoc(jobs()[args.job]))
        return 0
    for name, job in jobs().items():
        print(f"{name:32} {job.__doc__.splitlines()[0]}")
    return 0


def _create_service(args: Namespace) -> Service:
    token = os.environ.get("FOOTBALL_API_KEY")
    if not token:
        raise SystemExit("Set FOOTBALL_API_KEY to the service's token")
    return Service(args.url, token, connections=args.connections)


def _warehouse(spark: SparkSession, args: Namespace) -> Warehouse:
    if not args.database:
        return ParquetWarehouse(spark, args.target)
    settings = ConnectionSettings.from_environment()
    if not settings:
        raise SystemExit("Set POSTGRES_HOST or TOUCHLINE_JDBC_URL to use --database")
    return DatabaseWarehouse(spark, settings)


def _filter_since(responses: DataFrame, start: datetime | None) -> DataFrame:
    return responses.where(col("run_at") >= start) if start else responses


def _utc_instant(text: str) -> datetime:
    instant = datetime.fromisoformat(text)
    return instant if instant.tzinfo else instant.replace(tzinfo=timezone.utc)


def _code_or_id(text: str) -> str | int:
    return int(text) if text.isdigit() else text


def _setting(text: str) -> tuple[str, str]:
    name, value = text.split("=", 1)
    return name, value


def _build_parser() -> ArgumentParser:
    source, service, loading, since, folder, folder_or_database = (
        ArgumentParser(add_help=False) for _ in range(6)
    )
    source.add_argument(
        "--source", required=True, help="folder of the landed responses"
    )
    service.add_argument("--url", required=True, help="base address of the service")
    service.add_argument(
        "--competitions", nargs="+", default=DEFAULT_COMPETITIONS, metavar="CODE"
    )
    service.add_argument(
        "--connections", type=int, default=1, help="requests at a time"
    )
    loading.add_argument(
        "--on-failure",
        choices=[way.value for way in OnFailure],
        default=OnFailure.STOP_RUN.value,
    )
    loading.add_argument(
        "--report", metavar="FOLDER", help="append one row per pull here"
    )
    loading.add_argument(
        "--reject-long-text",
        action="store_true",
        help="set rows over the length limits aside",
    )
    leagues = ArgumentParser(add_help=False)
    leagues.add_argument(
        "--competitions",
        nargs="+",
        type=_code_or_id,
        metavar="CODE_OR_ID",
        help="only these leagues",
    )
    since.add_argument(
        "--since",
        type=_utc_instant,
        help="skip runs before this ISO 8601 time (default zone: UTC)",
    )
    folder.add_argument("--target", required=True, help="folder of the warehouse")
    either = folder_or_database.add_mutually_exclusive_group(required=True)
    either.add_argument("--target", help="folder of the warehouse")
    either.add_argument(
        "--database",
        action="store_true",
        help="use the database that the environment names",
    )

    parser = ArgumentParser(prog="touchline")
    parser.add_argument(
        "--conf",
        type=_setting,
        action="append",
        default=[],
        help="a Spark setting, as NAME=VALUE",
    )
    commands = parser.add_subparsers(required=True)

    def command(function: Callable, *shared: ArgumentParser) -> ArgumentParser:
        about = function.__doc__
        added = commands.add_parser(
            function.__name__.lstrip("_"), parents=shared, help=about, description=about
        )
        added.set_defaults(command=function)
        return added

    setup = command(_setup, folder_or_database)
    setup.add_argument("--copy-from", metavar="FOLDER")
    setup.add_argument(
        "--with-limits", action="store_true", help="create text columns as VARCHAR(n)"
    )
    command(_sync, service, source, folder_or_database, loading)

    fetch = command(_fetch, service, source)
    fetch.add_argument(
        "--season",
        type=int,
        help="starting year of a past season to fetch the matches of",
    )
    fetch.add_argument(
        "--lookups",
        nargs="+",
        metavar="ENDPOINT",
        help="fetch these instead, such as teams/57",
    )

    load = command(_load, source, folder_or_database, loading, since)
    load.add_argument(
        "--competitions",
        nargs="+",
        metavar="CODE",
        help="codes in loading order (default: all)",
    )
    load.add_argument(
        "--layout",
        choices=_READERS_BY_LAYOUT,
        default="tables",
        help="how the responses lie in the source",
    )

    command(_replay, source, folder_or_database)
    command(_update, source, folder, since).add_argument("kind", choices=_UPDATES)
    command(_deduplicate, folder)
    command(_repair, folder_or_database).add_argument(
        "--source", help="take teams from these responses if possible"
    )
    command(_compact, folder)

    stream = command(_stream, source, folder)
    stream.add_argument("streams", nargs="+", choices=_STREAMS)
    stream.add_argument(
        "--interval",
        help="keep running with this pause, such as '1 minute' (default: catch up, end)",
    )
    stream.add_argument("--files-per-batch", type=int, default=1000)

    refresh = command(_refresh, folder_or_database, leagues)
    refresh.add_argument("--extracts", required=True, metavar="FOLDER")
    refresh.add_argument(
        "--source", help="folder of the landed responses, in which codes are looked up"
    )
    command(_publish, folder_or_database).add_argument(
        "--to", required=True, metavar="FOLDER"
    )

    run = command(_run, leagues)
    run.add_argument("job", choices=jobs(), metavar="JOB")
    run.add_argument(
        "--data", required=True, help="folder of the tables that the job reads"
    )
    run.add_argument(
        "--target",
        help="keep the tables or the model that the job derives in this warehouse folder",
    )
    run.add_argument(
        "--where",
        default="true",
        help="a condition on the result, such as 'competition_id = 7'",
    )
    run.add_argument(
        "--output",
        help="write the result to this new folder instead of showing its first rows",
    )

    command(_list).add_argument("job", nargs="?", choices=jobs(), metavar="JOB")
    return parser
