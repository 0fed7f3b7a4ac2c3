"""Add the feed's group label to matches and standings, so that each group in a competition has its own standings."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    desc,
    lit,
    schema_of_variant,
    when,
)
from pyspark.sql.types import VariantType

from touchline.feeds import MATCHES, PULL_KEY, STANDINGS, Feed, Field
from touchline.functions.dates import to_utc_date
from touchline.operators.flatten import (
    deduplicate_responses,
    spread,
    explode_valid_entries,
)
from touchline.operators.incremental import append_snapshots
from touchline.operators.keyed import (
    first_per_key,
    skew_join,
    union_all,
    filter_not_null,
)
from touchline.operators.results import SEASON_KEY, TEAM_SEASON_KEY
from touchline.session import run_concurrently
from touchline.sources.scratch import ScratchSpace
from touchline.sources.warehouse import Warehouse, get_output_warehouse, read_table
from touchline.tables import TEXT, Table


def _string_or_null(value: Column) -> Column:
    return when(schema_of_variant(value) == "STRING", value.cast("string"))


def _with_label_column(table: Table) -> Table:
    return replace(table, columns={**table.columns, "group_label": TEXT})


_GROUP_LABEL_FIELD = Field(
    "group_label", "group", convert=_string_or_null, json_type=VariantType()
)

GROUPED_MATCHES = replace(
    MATCHES,
    table=_with_label_column(MATCHES.table),
    entry=(*MATCHES.entry, _GROUP_LABEL_FIELD),
)
GROUPED_STANDINGS = replace(
    STANDINGS,
    table=_with_label_column(STANDINGS.table),
    section=(*STANDINGS.section, _GROUP_LABEL_FIELD),
)

# Join keys used to look up a stored row's label in the feed entries.
_JOIN_KEYS = {GROUPED_MATCHES: ("match_id",), GROUPED_STANDINGS: TEAM_SEASON_KEY}


def backfill_group_labels(
    existing: DataFrame, responses: DataFrame, feed: Feed
) -> DataFrame:
    """Backfill existing rows with their latest label from valid responses, breaking ties by the smallest label.

    Standings rows with a null id or the placeholder id 0 remain unlabelled.
    """
    join_keys = _JOIN_KEYS[feed]
    entries = filter_not_null(
        explode_valid_entries(spread(responses), feed.only(*join_keys, "group_label")),
        "group_label",
    )
    if feed is GROUPED_STANDINGS:
        entries = entries.where(~lit(0).isin(*map(col, join_keys)))
    labels = first_per_key(entries, join_keys, [desc("run_at"), "group_label"]).select(
        *join_keys, "group_label"
    )
    return skew_join(existing, labels, join_keys, "left")


def load_group_snapshots(responses: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Append standings to the labelled table, one snapshot per competition, group and UTC day. Idempotent."""
    entries = explode_valid_entries(
        deduplicate_responses(responses),
        GROUPED_STANDINGS.only("competition_id", "group_label"),
    )
    candidates = entries.groupBy(*PULL_KEY, "competition_id", "group_label").agg(
        count("*").alias("row_count")
    )
    with ScratchSpace(warehouse.spark) as scratch:
        return append_snapshots(
            warehouse,
            GROUPED_STANDINGS,
            responses,
            scratch.save(candidates),
            per="group_label",
        )


def group_label_migration(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Backfill group labels on matches and standings, then load daily snapshots per group.

    Without labels, only the first group of the day is stored as the competition's snapshot. The result has one row per
    table, competition, season and label, with counts of total rows, newly added rows and distinct load dates.
    """
    warehouse = get_output_warehouse(spark, target)
    responses = {feed: read_table(spark, data_dir, feed.raw) for feed in _JOIN_KEYS}
    existing = {
        feed: read_table(spark, data_dir, feed.table).drop("group_label")
        for feed in _JOIN_KEYS
    }

    def migrate(feed: Feed) -> DataFrame:
        return warehouse.replace(
            feed.table, backfill_group_labels(existing[feed], responses[feed], feed)
        )

    def select_report_columns(feed: Feed, df: DataFrame, is_new: bool) -> DataFrame:
        metadata_cols = lit(feed.table.name).alias("table_name"), lit(is_new).alias(
            "is_new"
        )
        return df.select(*metadata_cols, *SEASON_KEY, "group_label", "loaded_at")

    report_dfs = [
        select_report_columns(feed, df, False)
        for feed, df in run_concurrently(spark, migrate, _JOIN_KEYS).items()
    ]
    report_dfs.append(
        select_report_columns(
            GROUPED_STANDINGS,
            load_group_snapshots(responses[GROUPED_STANDINGS], warehouse),
            True,
        )
    )
    return (
        union_all(report_dfs)
        .groupBy("table_name", *SEASON_KEY, "group_label")
        .agg(
            count("*").alias("row_count"),
            count_if("is_new").alias("added"),
            count_distinct(to_utc_date("loaded_at")).alias("load_days"),
        )
    )
