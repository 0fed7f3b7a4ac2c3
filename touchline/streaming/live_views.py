"""Live match states, standings and scorer lists. A late-arriving response never overwrites a newer one.

Each micro-batch looks up only its own keys and writes only changed rows. The tables are clustered by key, so files
for other keys are neither read nor rewritten.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    greatest,
    least,
    lit,
    max_by,
    row_number,
    struct,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from touchline.feeds import MATCHES, SCORERS
from touchline.operators.flatten import spread, explode_valid_entries
from touchline.operators.keyed import first_per_key, lookup_join
from touchline.operators.ordered import OrderedGroups
from touchline.operators.results import (
    SEASON_KEY,
    TEAM_SEASON_KEY,
    goal_margin,
    with_position,
)
from touchline.operators.snapshots import scorer_order
from touchline.operators.validation import validate_responses, is_valid
from touchline.plans.maintenance.league_totals import (
    RESULT_COLUMNS,
    TOTAL_COLUMNS,
    LeagueTotals,
)
from touchline.sources.responses import stream_feed
from touchline.sources.scratch import ScratchSpace
from touchline.sources.warehouse import ParquetWarehouse, create_scratch_warehouse
from touchline.streaming.runner import StreamTarget, await_all
from touchline.tables import (
    BIGINT,
    DIM_SCORERS,
    FACT_MATCHES,
    INT,
    TEXT,
    TIMESTAMP,
    Table,
)

_MATCH_VALUE_COLUMNS = (
    *SEASON_KEY,
    "utc_date",
    "status",
    "home_score_fulltime",
    "away_score_fulltime",
    "winner",
)
_SCORER_VALUE_COLUMNS = ("player_name", "team_id", "goals", "assists", "penalties")

MATCH_STATES = Table(
    "match_states",
    key=("match_id",),
    columns={
        **FACT_MATCHES.types_of("match_id", *_MATCH_VALUE_COLUMNS),
        "updated_at": TIMESTAMP,
        "competition_code": TEXT,
        "first_seen": TIMESTAMP,
        "first_finished": TIMESTAMP,
    },
    clustered=True,
)

LIVE_RESULTS = Table(
    "live_results",
    key=("match_id",),
    columns={
        **FACT_MATCHES.types_of("match_id", *RESULT_COLUMNS),
        "run_at": TIMESTAMP,
        "competition_code": TEXT,
    },
    clustered=True,
)
LIVE_TOTALS = LeagueTotals(
    "live_totals", LIVE_RESULTS, recency=("run_at", "competition_code")
)

LIVE_SCORERS = Table(
    "live_scorers",
    key=("competition_code", "player_id"),
    columns={
        "competition_code": TEXT,
        "player_id": BIGINT,
        "place": INT,
        **DIM_SCORERS.types_of(*_SCORER_VALUE_COLUMNS),
        "run_at": TIMESTAMP,
    },
    clustered=True,
)


def merge_match_states(responses: DataFrame, warehouse: ParquetWarehouse) -> None:
    """Upsert each match's latest state and its `first_seen` and `first_finished` timestamps from a micro-batch."""
    run_at = col("run_at")
    entries_df = explode_valid_entries(
        spread(responses), MATCHES.only(*_MATCH_VALUE_COLUMNS)
    ).withColumns(
        {
            "updated_at": run_at,
            "first_finished": when(col("status") == "FINISHED", run_at),
        }
    )
    # Structs compare field by field, so the first two fields determine which response is newer.
    state = struct("updated_at", "competition_code", *_MATCH_VALUE_COLUMNS)
    incoming_df = entries_df.groupBy("match_id").agg(
        max_by(state, struct("run_at", "competition_code", -col("entry_no"))).alias(
            "new_state"
        ),
        F.min("run_at").alias("new_seen"),
        F.min("first_finished").alias("new_finished"),
    )
    existing_record = struct(state.alias("state"), "first_seen", "first_finished")
    merged_record = struct(
        greatest("new_state", state).alias("state"),
        least("new_seen", "first_seen").alias("first_seen"),
        least("new_finished", "first_finished").alias("first_finished"),
    )
    with ScratchSpace(warehouse.spark) as scratch:
        joined_df = lookup_join(
            scratch.save(incoming_df), warehouse.read(MATCH_STATES), ["match_id"]
        )
        changed_df = joined_df.withColumn("new", merged_record).where(
            col("new") != existing_record
        )
        warehouse.merge(
            MATCH_STATES,
            changed_df.select(
                "match_id", "new.state.*", "new.first_seen", "new.first_finished"
            ),
        )


def read_live_standings(warehouse: ParquetWarehouse) -> DataFrame:
    """Return the live totals with positions, computed on read because one result can reorder an entire league."""
    totals_df = (
        warehouse.read(LIVE_TOTALS.totals)
        .where(col("played") > 0)
        .withColumn("goal_difference", goal_margin())
    )
    return with_position(
        totals_df, OrderedGroups(SEASON_KEY, sized_by=totals_df)
    ).select(*TEAM_SEASON_KEY, "position", *TOTAL_COLUMNS)


def replace_scorer_lists(responses: DataFrame, warehouse: ParquetWarehouse) -> None:
    """Replace a competition's entire scorer list if the batch has a valid response newer than the stored list."""
    competition_key = ["competition_code"]
    valid_df = validate_responses(spread(responses), SCORERS.only()).where(is_valid())
    existing_df = (
        warehouse.read(LIVE_SCORERS)
        .where(col("place") == 1)
        .select(*competition_key, col("run_at").alias("stored_at"))
    )
    with ScratchSpace(warehouse.spark) as scratch:
        latest_df = scratch.save(
            first_per_key(valid_df, competition_key, [desc("run_at")]).select(
                *responses.columns
            )
        )
        updates_df = lookup_join(latest_df, existing_df, competition_key).where(
            coalesce(col("stored_at") < col("run_at"), lit(True))
        )
        # Each competition now has a single response, which bounds the size of the window partitions.
        players_df = first_per_key(
            explode_valid_entries(updates_df, SCORERS.only(*_SCORER_VALUE_COLUMNS)),
            LIVE_SCORERS.key,
            ["entry_no"],
        )
        ranked_df = players_df.withColumn(
            "place",
            row_number().over(
                Window.partitionBy(competition_key).orderBy(scorer_order())
            ),
        )
        warehouse.merge(
            LIVE_SCORERS, ranked_df.select(*LIVE_SCORERS.columns), on=[competition_key]
        )


def start_match_states_stream(
    responses: DataFrame, target: StreamTarget
) -> StreamingQuery:
    return target.start(MATCH_STATES.name, responses, merge_match_states)


def start_live_standings_stream(
    responses: DataFrame, target: StreamTarget
) -> StreamingQuery:
    return target.start(LIVE_TOTALS.name, responses, LIVE_TOTALS.apply)


def start_live_scorers_stream(
    responses: DataFrame, target: StreamTarget
) -> StreamingQuery:
    return target.start(LIVE_SCORERS.name, responses, replace_scorer_lists)


def stream_match_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the match feed into a table of each match's current state.

    Returns one row per match, from the latest run that included it. `first_finished` is when its result was first
    ingested.
    """
    warehouse = create_scratch_warehouse(spark)
    await_all(
        [
            start_match_states_stream(
                stream_feed(spark, data_dir, MATCHES), StreamTarget(warehouse)
            )
        ]
    )
    return warehouse.read(MATCH_STATES).drop("competition_code")


def stream_live_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the match feed into live league standings.

    Returns one row per team and season, ranked as in `derive_standings`. A result that is later corrected or annulled
    is retracted from the totals.
    """
    warehouse = create_scratch_warehouse(spark)
    await_all(
        [
            start_live_standings_stream(
                stream_feed(spark, data_dir, MATCHES), StreamTarget(warehouse)
            )
        ]
    )
    return read_live_standings(warehouse)


def stream_live_scorers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the scorer feed into a live scorer list for each competition.

    Returns one row per competition code and player. A newer valid list fully replaces the previous one, so players
    who are no longer listed are deleted.
    """
    warehouse = create_scratch_warehouse(spark)
    await_all(
        [
            start_live_scorers_stream(
                stream_feed(spark, data_dir, SCORERS), StreamTarget(warehouse)
            )
        ]
    )
    return warehouse.read(LIVE_SCORERS)
