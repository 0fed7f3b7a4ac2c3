"""Infer missing dimension members from the fact tables, so that dashboard joins do not drop fact rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnull, least, lit, nullif

from touchline.feeds import TEAMS
from touchline.operators.flatten import explode_selected_entries
from touchline.operators.incremental import (
    RUN_ORDER,
    append_new_rows,
    build_date_rows,
    build_valid_candidates,
)
from touchline.operators.keyed import first_per_key, union_with_label, union_all
from touchline.operators.results import own, explode_team_sides
from touchline.sources.scratch import ScratchSpace
from touchline.sources.warehouse import Warehouse, read_table, create_working_copy
from touchline.tables import (
    DIM_DATES,
    DIM_TEAMS,
    FACT_MATCHES,
    SNAPSHOT_TABLES,
    STAR_SCHEMA,
)


def is_inferred() -> Column:
    """Return whether all attributes of a dim_teams row except its name are null. Feed rows have at least empty strings."""
    attribute_cols = [
        name
        for name in DIM_TEAMS.columns
        if name not in ("team_id", "team_name", "loaded_at")
    ]
    return least(*map(isnull, attribute_cols))


def infer_team_rows(matches: DataFrame, *snapshots: DataFrame) -> DataFrame:
    """Build a dim_teams row for each team except placeholder 0, with its earliest non-empty name and other attributes null."""
    team_sides = explode_team_sides(matches).withColumn("team_name", own("team_name"))
    team_refs = union_all(
        df.select("team_id", "team_name", "loaded_at")
        for df in (team_sides, *snapshots)
    )
    team_names = (
        team_refs.where(col("team_id") != 0)
        .groupBy("team_id", nullif("team_name", lit("")).alias("team_name"))
        .agg(F.min("loaded_at").alias("loaded_at"))
    )
    earliest_names = first_per_key(
        team_names, ["team_id"], [isnull("team_name"), "loaded_at", "team_name"]
    )
    return earliest_names.withColumns(
        {
            name: lit(None)
            for name in DIM_TEAMS.columns
            if name not in earliest_names.columns
        }
    )


def infer_date_rows(matches: DataFrame) -> DataFrame:
    """Build a dim_dates row for each match date, using the minimum matchday on that date."""
    return build_date_rows(
        matches.groupBy("match_date").agg(F.min("matchday").alias("matchday"))
    )


def repair_dimensions(
    warehouse: Warehouse, team_responses: DataFrame | None = None
) -> DataFrame:
    """Append missing teams and dates to the dimensions and return the added members. Idempotent.

    A team found in a valid response gets the same row as in a regular load, replacing any previously inferred row.
    """
    matches, *snapshots = (
        warehouse.read(table) for table in (FACT_MATCHES, *SNAPSHOT_TABLES)
    )
    responses = (
        TEAMS.raw.empty(warehouse.spark) if team_responses is None else team_responses
    )
    teams = _repair_teams(warehouse, infer_team_rows(matches, *snapshots), responses)
    dates = append_new_rows(warehouse, DIM_DATES, infer_date_rows(matches))
    added_members = {
        DIM_TEAMS: teams.select("team_id", "team_name", "origin"),
        DIM_DATES: dates.select(
            "date_id", col("full_date").cast("string"), lit("facts")
        ),
    }
    return union_with_label(
        "table_name",
        {
            t.name: df.toDF("key_id", "label", "origin")
            for t, df in added_members.items()
        },
    )


def _repair_teams(
    warehouse: Warehouse, inferred_teams: DataFrame, responses: DataFrame
) -> DataFrame:
    existing = warehouse.read(DIM_TEAMS).select(
        "team_id", is_inferred().alias("was_inferred")
    )
    with ScratchSpace(warehouse.spark) as scratch:
        teams_to_repair = scratch.save(
            inferred_teams.join(existing, "team_id", "left").where(
                coalesce("was_inferred", lit(True))
            )
        )
        earliest_candidates = first_per_key(
            build_valid_candidates(responses, TEAMS),
            ["team_id"],
            [*RUN_ORDER, "entry_no"],
        )
        selected = earliest_candidates.join(
            teams_to_repair.select("team_id", "was_inferred"), "team_id"
        )
        entries = explode_selected_entries(
            responses, TEAMS, selected, scratch, "was_inferred"
        ).where(~is_inferred())
        feed_teams = scratch.save(entries.select(*teams_to_repair.columns))
        warehouse.delete(DIM_TEAMS, feed_teams.where("was_inferred"))
        new_rows = union_with_label(
            "origin",
            {
                "feed": feed_teams,
                "facts": teams_to_repair.join(feed_teams, "team_id", "left_anti"),
            },
        )
        return append_new_rows(warehouse, DIM_TEAMS, new_rows)


def dimension_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add teams and dates that are referenced by facts but missing from the dimensions, on a copy of the warehouse.

    A partially failed run stores matches without their dates, and cup opponents may not appear in any team list.
    The result has one row per added member, labelled with its name or date. `origin` is 'feed' for a team found in
    a valid response. A team inferred from the 'facts' alone has only its name until a later repair finds it in the
    feed.
    """
    return repair_dimensions(
        create_working_copy(spark, data_dir, *STAR_SCHEMA),
        read_table(spark, data_dir, TEAMS.raw),
    )
