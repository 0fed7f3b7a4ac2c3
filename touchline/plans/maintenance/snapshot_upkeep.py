"""Deduplicate and compact the snapshot tables, which are the largest in the warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, struct, when

from touchline.functions.dates import to_utc_date
from touchline.operators.keyed import (
    union_with_label,
    find_duplicate_candidates,
    skew_join,
)
from touchline.operators.ordered import OrderedGroups, WindowScan, lead, lag, row_number
from touchline.session import run_concurrently
from touchline.sources.scratch import materialize
from touchline.sources.warehouse import (
    ParquetWarehouse,
    get_output_warehouse,
    read_table,
    create_working_copy,
)
from touchline.tables import (
    BIGINT,
    SNAPSHOT_TABLES,
    STANDINGS_SNAPSHOT,
    TIMESTAMP,
    Table,
)

_SERIES_KEY = ("competition_id", "season_id", "standing_type", "team_id")
_TRACKED_COLUMNS = ("position", "played_games", "goals_for", "goals_against", "points")

STANDINGS_PERIODS = Table(
    "standings_periods",
    key=("first_id",),
    columns={
        "first_id": BIGINT,
        **STANDINGS_SNAPSHOT.types_of(*_SERIES_KEY, *_TRACKED_COLUMNS),
        "valid_from": TIMESTAMP,
        "valid_to": TIMESTAMP,
        "row_count": BIGINT,
    },
)


def find_duplicate_rows(snapshots: DataFrame) -> DataFrame:
    """Find rows loaded after a competition's first load of the day, and duplicate rows within that first load.

    Rows whose competition id is null or the placeholder 0 may come from different competitions and are never flagged.
    """
    day_key = ["competition_id", "load_date"]
    content_cols = [name for name in snapshots.columns if name != "id"]
    df = snapshots.where(col("competition_id") != 0).withColumn(
        "load_date", to_utc_date("loaded_at")
    )

    # Only days with multiple loads are included, so this is small for a healthy table.
    reloaded_days = materialize(
        df.groupBy(day_key)
        .agg(
            F.min("loaded_at").alias("first_load"),
            F.max("loaded_at").alias("last_load"),
        )
        .where(col("first_load") < col("last_load"))
    )
    later_loads = skew_join(df, reloaded_days, day_key).where(
        col("loaded_at") > col("first_load")
    )

    duplicate_candidates = materialize(
        skew_join(
            find_duplicate_candidates(df, content_cols), reloaded_days, day_key, "left"
        )
        .where(col("loaded_at") == coalesce("first_load", "loaded_at"))
        .select("id", *day_key, struct(content_cols).alias("content"))
    )
    ids_to_keep = duplicate_candidates.groupBy("content").agg(F.min("id").alias("id"))
    repeated_entries = duplicate_candidates.join(ids_to_keep, "id", "left_anti")

    duplicates_by_reason = {
        "later_load": later_loads.select("id", *day_key),
        "repeated_entry": repeated_entries.select("id", *day_key),
    }
    return union_with_label("reason", duplicates_by_reason).select(
        "id", *day_key, "reason"
    )


def deduplicate_snapshots(warehouse: ParquetWarehouse) -> DataFrame:
    """Delete duplicates from both snapshot tables, and report each removed row with the reason."""

    def deduplicate_table(table: Table) -> DataFrame:
        duplicates = materialize(find_duplicate_rows(warehouse.read(table)))
        warehouse.delete(table, duplicates)
        return duplicates

    removed = run_concurrently(warehouse.spark, deduplicate_table, SNAPSHOT_TABLES)
    return union_with_label(
        "table_name", {table.name: df for table, df in removed.items()}
    )


def build_validity_periods(standings: DataFrame) -> DataFrame:
    """Collapse consecutive snapshots in which a team's standing is unchanged into one validity period (SCD Type 2)."""
    history = standings.select(
        *_SERIES_KEY, "id", "loaded_at", struct(*_TRACKED_COLUMNS).alias("line")
    )
    return OrderedGroups(_SERIES_KEY, sized_by=history).apply(
        history, _collapse_to_periods
    )


def _collapse_to_periods(lines: DataFrame, scan: WindowScan) -> DataFrame:
    order_cols = ["loaded_at", "id"]
    windowed = scan(
        lines, order_cols, number=row_number(), before=lag("line"), next_id=lead("id")
    )
    # A period ends where the next one starts, or at the last row of its series.
    boundaries = (
        windowed.withColumn("starts", ~col("line").eqNullSafe(col("before")))
        .where(col("starts") | col("next_id").isNull())
        .drop("before", "next_id")
    )
    intervals = scan(
        boundaries, order_cols, end=lead(struct("number", "loaded_at", "starts"))
    )
    last_row_number = when(col("end.starts"), col("end.number") - 1).otherwise(
        coalesce("end.number", "number")
    )
    return intervals.where("starts").select(
        col("id").alias("first_id"),
        *_SERIES_KEY,
        "line.*",
        col("loaded_at").alias("valid_from"),
        when(col("end.starts"), col("end.loaded_at")).alias("valid_to"),
        (last_row_number - col("number") + 1).alias("row_count"),
    )


def snapshot_deduplicate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate copies of the snapshot tables where the once-per-day load check failed.

    The first load per competition and UTC day is kept. The result lists every removed row as either a 'later_load' or
    a 'repeated_entry' (a duplicate of a row with a smaller id).
    """
    return deduplicate_snapshots(create_working_copy(spark, data_dir, *SNAPSHOT_TABLES))


def standings_compaction(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write the standings history as validity periods during which a team's standing did not change.

    Most snapshots repeat the previous one, since teams play about once a week. Each period has the id and load time of
    its first row, the number of snapshot rows it covers, and the start of the next period as `valid_to`.
    """
    periods = build_validity_periods(read_table(spark, data_dir, STANDINGS_SNAPSHOT))
    return get_output_warehouse(spark, target).replace(STANDINGS_PERIODS, periods)
