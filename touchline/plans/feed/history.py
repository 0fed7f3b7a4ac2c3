"""Team and match change history derived from the raw feed. The warehouse keeps only the first version of each row."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, inline, lit, struct

from touchline.feeds import MATCHES, TEAMS, Feed
from touchline.operators.flatten import explode_all_entries, spread
from touchline.operators.keyed import first_per_key, filter_not_null
from touchline.operators.ordered import OrderedGroups, WindowScan, lead, lag, row_number
from touchline.sources.scratch import materialize
from touchline.sources.warehouse import get_output_warehouse, read_table
from touchline.tables import BIGINT, DIM_TEAMS, INT, TIMESTAMP, Table

_TEAM_ATTRIBUTES = {
    name: dtype
    for name, dtype in DIM_TEAMS.columns.items()
    if name not in ("team_id", "loaded_at")
}
_TRACKED_MATCH_FIELDS = (
    "status",
    "utc_date",
    "home_score_fulltime",
    "away_score_fulltime",
)

TEAM_HISTORY = Table(
    "team_history",
    key=("team_id", "version"),
    columns={
        "team_id": BIGINT,
        "version": INT,
        **_TEAM_ATTRIBUTES,
        "valid_from": TIMESTAMP,
        "valid_to": TIMESTAMP,
    },
)


def build_team_versions(responses: DataFrame) -> DataFrame:
    """Build SCD Type 2 team versions, each valid from the run in which it first appeared until the next change."""

    def assign_versions(df: DataFrame, scan: WindowScan) -> DataFrame:
        return scan(
            _detect_changes(df, scan),
            ["run_at"],
            version=row_number(),
            valid_to=lead("run_at"),
        )

    observations = _extract_observations(responses, TEAMS, *_TEAM_ATTRIBUTES)
    versions = OrderedGroups(["team_id"], sized_by=observations).apply(
        observations, assign_versions
    )
    return versions.select(
        "team_id",
        col("version").cast("int"),
        "now.*",
        col("run_at").alias("valid_from"),
        "valid_to",
    )


def detect_match_changes(responses: DataFrame) -> DataFrame:
    """Return one row per match, run and tracked field whose value changed since the match's previous run."""
    observations = _extract_observations(responses, MATCHES, *_TRACKED_MATCH_FIELDS)
    changes = OrderedGroups(["match_id"], sized_by=observations).apply(
        observations, _detect_changes
    )
    field_diffs = [
        struct(
            lit(name).alias("field"),
            col(f"before.now.{name}").cast("string").alias("old_value"),
            col(f"now.{name}").cast("string").alias("new_value"),
        )
        for name in _TRACKED_MATCH_FIELDS
    ]
    return (
        filter_not_null(changes, "before")
        .select(
            "match_id",
            "run_at",
            inline(array(field_diffs)),
            col("before.run_at").alias("previous_run_at"),
        )
        .where(~col("old_value").eqNullSafe(col("new_value")))
    )


def _extract_observations(
    responses: DataFrame, feed: Feed, *tracked_columns: str
) -> DataFrame:
    """Return one row per id and run, with `tracked_columns` in the `now` struct.

    Deduplication keeps the row with the lowest competition code, then the lowest entry number.
    """
    key = feed.checked_id
    entries = filter_not_null(
        explode_all_entries(spread(responses), feed.only(*tracked_columns)), key
    )
    deduplicated = first_per_key(
        entries, [key, "run_at"], ["competition_code", "entry_no"]
    )
    return materialize(
        deduplicated.select(key, "run_at", struct(*tracked_columns).alias("now"))
    )


def _detect_changes(sightings: DataFrame, scan: WindowScan) -> DataFrame:
    """Keep each id's first observation and any that differ from the previous one, which is added as `before`."""
    with_previous = scan(sightings, ["run_at"], before=lag(struct("run_at", "now")))
    return with_previous.where(~col("now").eqNullSafe(col("before.now")))


def team_history(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write every version of each team's attributes with its validity period.

    This is a Type 2 slowly changing dimension. Any change between runs creates a new version, including a revert to an
    earlier value or a change from null to ''. The current version has a null `valid_to`.
    """
    versions = build_team_versions(read_table(spark, data_dir, TEAMS.raw))
    return get_output_warehouse(spark, target).replace(TEAM_HISTORY, versions)


def match_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the status changes, rescheduled kick-offs and score corrections between runs.

    The result has one row per match, run and changed field, with the old and new values as strings. It shows how late
    corrections arrive, which determines the lookback window that updates need.
    """
    return detect_match_changes(read_table(spark, data_dir, MATCHES.raw))
