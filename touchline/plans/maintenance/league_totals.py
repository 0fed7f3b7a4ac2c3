"""Maintain league totals incrementally from a matches table by adding new results and retracting superseded ones."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, inline, lit, struct, zeroifnull

from touchline.feeds import MATCHES
from touchline.operators.flatten import get_latest_entries, explode_selected_entries
from touchline.operators.incremental import build_valid_candidates
from touchline.operators.keyed import lookup_join
from touchline.operators.results import (
    SEASON_KEY,
    TEAM_SEASON_KEY,
    team_record_aggregates,
    results_by_team,
)
from touchline.sources.scratch import ScratchSpace
from touchline.sources.warehouse import (
    ParquetWarehouse,
    read_table,
    create_working_copy,
)
from touchline.tables import BIGINT, FACT_MATCHES, Table

TOTAL_COLUMNS = ("played", "goals_for", "goals_against", "points")
# The columns that determine a match's contribution to the totals.
RESULT_COLUMNS = (
    *SEASON_KEY,
    "status",
    "home_team_id",
    "away_team_id",
    "home_score_fulltime",
    "away_score_fulltime",
)


@dataclass(frozen=True)
class LeagueTotals:
    """An aggregate table called `name`, with totals per team and season, and its source table `matches`.

    An incoming match supersedes the stored one if its `recency` columns are greater.

    The two tables cannot be written atomically, and other jobs may also modify the matches. The totals therefore
    record their source table version and are recomputed whenever that version is stale.
    """

    name: str
    matches: Table
    recency: tuple[str, ...]

    @property
    def totals(self) -> Table:
        return Table(
            self.name,
            TEAM_SEASON_KEY,
            dict.fromkeys((*TEAM_SEASON_KEY, *TOTAL_COLUMNS), BIGINT),
            clustered=True,
        )

    def current(self, warehouse: ParquetWarehouse) -> DataFrame:
        """Return the totals for the stored matches, recomputing them first if they are missing or stale."""
        totals_version = warehouse.version(self.totals)
        stored_note = totals_version.note if totals_version else None
        return (
            warehouse.read(self.totals)
            if stored_note == self._note(warehouse)
            else self.recount(warehouse)
        )

    def recount(self, warehouse: ParquetWarehouse) -> DataFrame:
        """Rebuild the totals from all stored matches. As in `apply`, a team with no remaining results keeps a row of zeros."""
        recomputed = (
            results_by_team(warehouse.read(self.matches), *SEASON_KEY)
            .groupBy(*TEAM_SEASON_KEY)
            .agg(*team_record_aggregates(*TOTAL_COLUMNS))
        )
        totals = recomputed.join(
            warehouse.read(self.totals).select(*TEAM_SEASON_KEY),
            list(TEAM_SEASON_KEY),
            "full",
        ).fillna(0)
        return warehouse.replace(self.totals, totals, note=self._note(warehouse))

    def apply(self, responses: DataFrame, warehouse: ParquetWarehouse) -> None:
        """Upsert new and updated matches from valid responses, and apply only their deltas to the totals."""
        totals = self.current(warehouse)
        updated_cols = [
            (zeroifnull(name) + col(f"{name}_change")).alias(name)
            for name in TOTAL_COLUMNS
        ]
        with ScratchSpace(warehouse.spark) as scratch:
            deltas = scratch.save(
                _compute_net_deltas(self._merge_matches(responses, warehouse))
            )
            updated_totals = lookup_join(deltas, totals, TEAM_SEASON_KEY).select(
                *TEAM_SEASON_KEY, *updated_cols
            )
            warehouse.merge(self.totals, updated_totals, note=self._note(warehouse))

    def _merge_matches(
        self, responses: DataFrame, warehouse: ParquetWarehouse
    ) -> DataFrame:
        """Upsert matches and return the written rows, each with its previous result, if any, in `superseded`."""
        existing = warehouse.read(self.matches).select(
            "match_id",
            struct(*self.recency).alias("stored"),
            struct(*RESULT_COLUMNS).alias("superseded"),
        )
        latest = get_latest_entries(
            build_valid_candidates(responses, MATCHES), "match_id"
        ).withColumn("loaded_at", col("run_at"))
        should_upsert = col("stored").isNull() | (struct(*self.recency) > col("stored"))
        with ScratchSpace(warehouse.spark) as scratch:
            selected = lookup_join(scratch.save(latest), existing, ["match_id"]).where(
                should_upsert
            )
            changes = explode_selected_entries(
                responses,
                MATCHES.only(*self.matches.columns),
                selected,
                scratch,
                "superseded",
            )
            return warehouse.merge(
                self.matches, changes.select(*self.matches.columns, "superseded")
            ).written

    def _note(self, warehouse: ParquetWarehouse) -> str | None:
        matches_version = warehouse.version(self.matches)
        return (
            f"sums up version {matches_version.number} of {self.matches.name}"
            if matches_version
            else None
        )


def _compute_net_deltas(changes: DataFrame) -> DataFrame:
    """Compute the net change in each team's totals: the new results minus the results they supersede."""
    new_result = struct(*RESULT_COLUMNS)
    old_result = col("superseded")
    signed_results = changes.where(~new_result.eqNullSafe(old_result)).select(
        inline(
            array(
                new_result.withField("sign", lit(1)),
                old_result.withField("sign", lit(-1)),
            )
        )
    )
    return (
        results_by_team(signed_results, *SEASON_KEY)
        .withColumn("played", lit(1))
        .groupBy(*TEAM_SEASON_KEY)
        .agg(
            *(
                F.sum(col("sign").cast("bigint") * col(name)).alias(f"{name}_change")
                for name in TOTAL_COLUMNS
            )
        )
    )


STORED_TOTALS = LeagueTotals("league_totals", FACT_MATCHES, recency=("loaded_at",))


def update_league_totals(
    responses: DataFrame, warehouse: ParquetWarehouse
) -> DataFrame:
    """Apply valid match responses to fact_matches and its totals, and return the totals alongside their previous values."""
    previous_totals = STORED_TOTALS.current(warehouse)
    STORED_TOTALS.apply(responses, warehouse)
    baseline = previous_totals.select(
        *TEAM_SEASON_KEY,
        *(col(name).alias(f"{name}_before") for name in ("played", "points")),
    )
    comparison = (
        warehouse.read(STORED_TOTALS.totals)
        .join(baseline, list(TEAM_SEASON_KEY), "left")
        .fillna(0)
    )
    return comparison.where((col("played") > 0) | (col("played_before") > 0))


def league_table_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update league totals from newly landed results and corrections, on a copy of fact_matches.

    A corrected or annulled result is retracted before its replacement is added, so the totals match a full recompute.
    The result has one row per team and season, with matches played and points before and after the update.
    """
    return update_league_totals(
        read_table(spark, data_dir, MATCHES.raw),
        create_working_copy(spark, data_dir, FACT_MATCHES),
    )
