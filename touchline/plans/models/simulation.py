"""Estimate final league position probabilities by Monte Carlo simulation of each season's remaining matches.

Each match's random numbers are seeded by its id, so both teams can be simulated independently with consistent results.
Large leagues can therefore be split across tasks, and the output does not depend on the partitioning.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    count_if,
    isnotnull,
    isnull,
    pmod,
    when,
    xxhash64,
)

from touchline.operators.keyed import skew_join, top_per_key
from touchline.operators.results import (
    POINTS_FOR_DRAW,
    POINTS_FOR_WIN,
    SEASON_KEY,
    TEAM_SEASON_KEY,
    sum_if,
)
from touchline.plans.analysis.schedules import (
    UNDECIDED_STATUSES,
    get_played_and_upcoming_sides,
)
from touchline.sources.scratch import ScratchSpace, materialize
from touchline.sources.warehouse import read_table
from touchline.tables import FACT_MATCHES

# Keeps the standard error of each estimated probability at or below 0.0065.
SIMULATIONS = 6000
DRAW_PROBABILITY = 0.25
_TOP_PLACES = 4
_LAST_PLACE = -1

# `times` counts a team's finishes in `place`. Partitioned leagues emit per-`simulation` rows with a `score` to merge on.
_PLACES_SCHEMA = "competition_id long, season_id long, team_id long, place long, times long, simulation long, score double"


def simulate_final_places(
    matches: DataFrame, simulations: int = SIMULATIONS, teams_per_task: int = 256
) -> DataFrame:
    """Return each team's record and probabilities of finishing first, top four or last in unfinished seasons."""
    sides = get_played_and_upcoming_sides(matches, UNDECIDED_STATUSES)
    is_upcoming = col("to_come")
    with ScratchSpace(matches.sparkSession) as scratch:
        standings = scratch.save(
            sides.groupBy(*TEAM_SEASON_KEY).agg(
                count_if(~is_upcoming).alias("played"),
                count_if(is_upcoming).alias("remaining"),
                sum_if(~is_upcoming, "points").alias("points"),
            )
        )
        seasons = standings.groupBy(*SEASON_KEY).agg(
            count("*").alias("teams"), F.max("remaining").alias("most_remaining")
        )
        teams = (
            skew_join(standings, seasons.where(col("most_remaining") > 0), SEASON_KEY)
            .withColumn("strength", (col("points") + 1) / (col("played") + 1))
            .withColumn("parts", ceil(col("teams") / teams_per_task))
        )
        opponents = teams.select(
            *SEASON_KEY,
            col("team_id").alias("opponent_id"),
            col("strength").alias("opposition"),
        )
        fixtures = sides.where(is_upcoming).select(
            *TEAM_SEASON_KEY, "opponent_id", "match_id", "at_home"
        )
        schedule = skew_join(
            teams,
            skew_join(fixtures, opponents, [*SEASON_KEY, "opponent_id"]),
            TEAM_SEASON_KEY,
            "left",
        )
        grouped = schedule.withColumn(
            "part", pmod(xxhash64("team_id"), "parts")
        ).groupBy(*SEASON_KEY, "parts", "part")
        places = _merge_partial_rankings(
            scratch.save(
                grouped.applyInArrow(_make_simulator(simulations), _PLACES_SCHEMA)
            )
        )

        place = col("place")
        conditions = {
            "p_first": place == 1,
            "p_top_four": place != _LAST_PLACE,
            "p_last": place == _LAST_PLACE,
        }
        probabilities = places.groupBy(*TEAM_SEASON_KEY).agg(
            *(
                (sum_if(condition, "times") / simulations).alias(name)
                for name, condition in conditions.items()
            )
        )
        return materialize(
            teams.select(*standings.columns)
            .join(probabilities, list(TEAM_SEASON_KEY), "left")
            .fillna(0.0)
        )


def _merge_partial_rankings(places: DataFrame) -> DataFrame:
    """Merge each partition's top and bottom teams into league-wide places for every simulation."""
    is_last = col("place") == _LAST_PLACE
    candidates = places.where(isnotnull("simulation"))
    order_by = [when(is_last, col("score")).otherwise(-col("score")), "team_id"]
    ranked = top_per_key(
        candidates, [*SEASON_KEY, "simulation", is_last], order_by, _TOP_PLACES, "rank"
    )
    merged = ranked.where(~is_last | (col("rank") == 1))
    merged = merged.withColumn(
        "place", when(is_last, _LAST_PLACE).otherwise(col("rank"))
    ).drop("rank")
    return places.where(isnull("simulation")).unionByName(merged)


def _make_simulator(simulations: int) -> Callable:
    """Build the Arrow UDF that simulates one league partition. It is nested so executors don't need this package."""

    def sample_uniform(*ids: int) -> np.ndarray:
        return np.random.default_rng(
            [len(ids), *(id_ % 2**64 for id_ in ids)]
        ).random(simulations)

    def simulate_partition(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        competition_id, season_id, num_partitions, _ = (value.as_py() for value in key)
        totals = {}
        for side in (row for batch in batches for row in batch.to_pylist()):
            team_id = side["team_id"]
            if team_id not in totals:
                # Break ties randomly by adding less than one point of jitter, resampled for each simulation.
                totals[team_id] = (
                    side["points"]
                    + sample_uniform(competition_id, season_id, team_id) / 2
                )
            if side["match_id"] is not None:
                samples = (
                    sample_uniform(side["match_id"])
                    if side["at_home"]
                    else 1 - sample_uniform(side["match_id"])
                )
                p_win = (
                    (1 - DRAW_PROBABILITY)
                    * side["strength"]
                    / (side["strength"] + side["opposition"])
                )
                is_win_or_draw = samples < p_win + DRAW_PROBABILITY
                totals[team_id] += (POINTS_FOR_WIN - POINTS_FOR_DRAW) * (
                    samples < p_win
                ) + POINTS_FOR_DRAW * is_win_or_draw

        team_ids = np.array(list(totals))
        scores = np.column_stack(list(totals.values()))
        ranking = np.argsort(-scores, axis=1)
        simulation_ids = np.arange(simulations)
        for place in [*range(1, min(_TOP_PLACES, len(totals)) + 1), _LAST_PLACE]:
            team_indices = ranking[:, -1 if place == _LAST_PLACE else place - 1]
            if num_partitions == 1:
                team_indices, counts = np.unique(team_indices, return_counts=True)
                merge_cols = pa.nulls(len(counts), pa.int64()), pa.nulls(
                    len(counts), pa.float64()
                )
            else:
                counts, merge_cols = np.ones_like(simulation_ids), (
                    simulation_ids,
                    scores[simulation_ids, team_indices],
                )
            key_cols = [
                np.full(len(counts), id_) for id_ in (competition_id, season_id)
            ]
            columns = [
                *key_cols,
                team_ids[team_indices],
                np.full(len(counts), place),
                counts,
                *merge_cols,
            ]
            yield pa.record_batch(
                columns, [*TEAM_SEASON_KEY, "place", "times", "simulation", "score"]
            )

    return simulate_partition


def season_simulation(
    spark: SparkSession, data_dir: str, simulations: int = SIMULATIONS
) -> DataFrame:
    """Estimate each team's probability of finishing first, in the top four or last, for every unfinished season.

    A team's strength is (points + 1) / (matches played + 1). Each remaining match is drawn with probability 0.25, and
    otherwise won in proportion to the two strengths. Ties on points are broken randomly. Results are reproducible.
    """
    return simulate_final_places(read_table(spark, data_dir, FACT_MATCHES), simulations)
