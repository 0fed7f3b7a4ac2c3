"""Update stored matches and teams from the feed. All of these jobs are idempotent."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, when

from touchline.feeds import MATCHES, RAW_LOOKUPS, TEAMS
from touchline.operators.documents import (
    field_types,
    extract_fields,
    build_struct_type,
    with_parsed_document,
)
from touchline.operators.flatten import (
    get_latest_entries,
    explode_selected_entries,
    spread,
    explode_valid_entries,
)
from touchline.operators.incremental import build_valid_candidates
from touchline.operators.keyed import first_per_key, skew_join, filter_not_null
from touchline.operators.results import SEASON_KEY
from touchline.sources.scratch import ScratchSpace
from touchline.sources.warehouse import (
    MergeResult,
    ParquetWarehouse,
    read_table,
    create_working_copy,
)
from touchline.tables import DIM_TEAMS, FACT_MATCHES, Table


def get_rows_to_upsert(
    warehouse: ParquetWarehouse, table: Table, source_df: DataFrame
) -> DataFrame:
    """Return the source rows that have a new key or a `run_at` later than the stored row's `loaded_at`.

    Expects one source row per key. Adds an `action` column: 'inserted' or 'replaced', respectively.
    """
    stored = warehouse.read(table).select(
        *table.key, col("loaded_at").alias("stored_at")
    )
    action = when(col("stored_at").isNull(), "inserted").when(
        col("stored_at") < col("run_at"), "replaced"
    )
    joined = source_df.join(stored, list(table.key), "left").select(
        *source_df.columns, action.alias("action")
    )
    return filter_not_null(joined, "action")


def merge_matches(responses: DataFrame, warehouse: ParquetWarehouse) -> MergeResult:
    """Upsert the latest record for each match in the valid responses.

    Each run contains the whole season. Entries are deduplicated by id first, so superseded responses are never
    fully parsed.
    """
    upserts = get_rows_to_upsert(
        warehouse,
        FACT_MATCHES,
        get_latest_entries(build_valid_candidates(responses, MATCHES), "match_id"),
    )
    with ScratchSpace(warehouse.spark) as scratch:
        matches = explode_selected_entries(
            responses, MATCHES, upserts, scratch, "action"
        )
        return warehouse.merge(
            FACT_MATCHES, matches.select(*FACT_MATCHES.columns, "action")
        )


def merge_team_details(lookups: DataFrame, warehouse: ParquetWarehouse) -> MergeResult:
    """Upsert each team from its latest single-team response, keyed on the id in the body rather than the endpoint."""
    responses = lookups.where(col("endpoint").startswith("teams/"))
    teams = (
        with_parsed_document(
            responses, build_struct_type(field_types(TEAMS.entry, DIM_TEAMS))
        )
        .withColumns(extract_fields(TEAMS.entry, DIM_TEAMS, col("document")))
        .withColumn("loaded_at", col("run_at"))
    )
    latest = first_per_key(
        filter_not_null(teams, "team_id"),
        ["team_id"],
        [desc("run_at"), desc("endpoint")],
    )
    return warehouse.merge(
        DIM_TEAMS,
        get_rows_to_upsert(warehouse, DIM_TEAMS, latest).select(
            *DIM_TEAMS.columns, "action"
        ),
    )


def reload_seasons(responses: DataFrame, warehouse: ParquetWarehouse) -> MergeResult:
    """Overwrite each past season with the latest valid response fetched for it.

    Stored matches that the season no longer lists are deleted, and matches that changed season are reassigned.
    """
    request_key = ["competition_code", "season"]
    season_responses = filter_not_null(responses, "season")
    with ScratchSpace(warehouse.spark) as scratch:
        candidates = scratch.save(
            explode_valid_entries(spread(season_responses), MATCHES.only())
        )
        latest_runs = candidates.groupBy(request_key).agg(
            F.max("run_at").alias("run_at")
        )
        selected = get_latest_entries(
            skew_join(candidates, latest_runs, [*request_key, "run_at"], "left_semi"),
            "match_id",
        )
        matches = explode_selected_entries(
            season_responses, MATCHES, selected, scratch
        ).select(*FACT_MATCHES.columns)
        return warehouse.merge(FACT_MATCHES, matches, on=[FACT_MATCHES.key, SEASON_KEY])


def _with_merge_label(
    merge_result: MergeResult, label_col: str, kept: Column, written: Column
) -> DataFrame:
    """Return the full merged table, with a label column that distinguishes kept rows from written rows."""
    written_df = merge_result.written.select(
        *merge_result.kept.columns, written.alias(label_col)
    )
    return merge_result.kept.withColumn(label_col, kept).unionByName(written_df)


def upsert_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest record for each match into a copy of fact_matches, updating fixtures with their results.

    A response only replaces rows loaded before its run, so late-arriving data never overwrites newer data. Returns the
    full merged table with each row's `action`: 'inserted', 'replaced' or 'kept'.
    """
    merge_result = merge_matches(
        read_table(spark, data_dir, MATCHES.raw),
        create_working_copy(spark, data_dir, FACT_MATCHES),
    )
    return _with_merge_label(
        merge_result, "action", kept=lit("kept"), written=col("action")
    )


def upsert_team_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert single-team responses into a copy of dim_teams to pick up changes such as new names and stadiums.

    A newer response replaces the whole row, including with nulls. Returns the full merged table with each
    row's `action`: 'inserted', 'replaced' or 'kept'.
    """
    merge_result = merge_team_details(
        read_table(spark, data_dir, RAW_LOOKUPS),
        create_working_copy(spark, data_dir, DIM_TEAMS),
    )
    return _with_merge_label(
        merge_result, "action", kept=lit("kept"), written=col("action")
    )


def season_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill entire past seasons in a copy of fact_matches.

    Uses the responses fetched for an explicit season. Unlike an upsert, this also deletes matches that the season
    no longer lists. Returns the full merged table, with `backfilled` set to true on the reloaded rows.
    """
    merge_result = reload_seasons(
        read_table(spark, data_dir, MATCHES.raw),
        create_working_copy(spark, data_dir, FACT_MATCHES),
    )
    return _with_merge_label(
        merge_result, "backfilled", kept=lit(False), written=lit(True)
    )
