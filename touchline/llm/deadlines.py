"""Parallel earliest-deadline-first (EDF) scheduling of unit-time jobs, based on sorting (Dekel and Sahni, 1984).

Slots form a binary tree of intervals. The bottom-up pass computes whether each job fits in the interval containing its
release time, ignoring jobs carried over from earlier intervals. The top-down pass assigns each interval's first half
to the highest-priority jobs that were carried over or that fit there. Each level takes one window function.

The lower levels run in parallel within partitions of consecutive slots, keyed by `stretch`. The upper levels process
only the jobs that may cross a partition boundary, plus one aggregate row per partition for the remaining jobs.
"""

from __future__ import annotations

from math import isqrt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    count_if,
    getbit,
    lit,
    shiftleft,
    shiftright,
    when,
)

from touchline.sources.scratch import ScratchSpace, materialize


def earliest_deadline_first(jobs: DataFrame) -> DataFrame:
    """Assign a `slot` to each (`lane`, `turn`) job based on its `release` and `deadline`. `turn` is zero-based.

    Each slot is assigned to the released job with the earliest deadline, with ties broken by ascending lane, nulls
    last. A slot stays idle if no job is ready. The input must be feasible: every job can run before its deadline.
    """
    with ScratchSpace(jobs.sparkSession) as scratch:
        jobs, metrics = scratch.save_measured(
            jobs,
            jobs=count("*"),
            lanes=count_if(col("turn") == 0),
            last=F.max("release"),
        )
        tree_height = ((metrics["last"] or 0) + metrics["jobs"]).bit_length()
        split_level = isqrt(metrics["jobs"] * metrics["lanes"]).bit_length()
        lower_levels = range(split_level)
        upper_levels = range(split_level, tree_height)

        jobs = jobs.withColumns(
            {"stretch": shiftright("release", split_level), "count": lit(1)}
        ).repartition("stretch")
        jobs = jobs.withColumn(
            "fits", _ranks_in_top_n(1, lit(True), "stretch", "release").cast("bigint")
        )
        jobs = scratch.save(_bottom_up_pass(jobs, lower_levels, "stretch"))

        is_local = shiftright(col("deadline") - 1, split_level) == col("stretch")
        max_exprs = (
            F.max(name).alias(name) for name in ("release", "deadline", "fits")
        )
        local_summary = (
            jobs.where(is_local)
            .groupBy("stretch")
            .agg(count("*").alias("count"), *max_exprs)
        )
        global_jobs = _bottom_up_pass(
            jobs.where(~is_local).unionByName(local_summary, allowMissingColumns=True),
            upper_levels,
        )
        global_jobs = _top_down_pass(
            global_jobs.withColumn("slot", lit(0).cast("bigint")), upper_levels
        )
        routed_jobs = global_jobs.where(col("turn").isNotNull()).withColumn(
            "stretch", shiftright("slot", split_level)
        )

        all_jobs = (
            jobs.where(is_local)
            .withColumn("slot", shiftleft("stretch", split_level))
            .unionByName(routed_jobs)
        )
        return materialize(
            _top_down_pass(
                all_jobs.repartition("stretch"), lower_levels, "stretch"
            ).select("lane", "turn", "slot")
        )


def _bottom_up_pass(jobs: DataFrame, levels: range, *partition_cols: str) -> DataFrame:
    """Extend the `fits` bitmask. Bit `n` is set if the job fits in the `2 ** n`-slot interval containing its release."""
    for level in levels:
        fits_child = _is_bit_set("fits", level)
        is_second_half_candidate = _is_bit_set("release", level) == fits_child
        is_selected = _ranks_in_top_n(
            1 << level,
            is_second_half_candidate,
            *partition_cols,
            shiftright("release", level + 1),
        )
        fits_parent = when(is_second_half_candidate, is_selected).otherwise(fits_child)
        jobs = jobs.withColumn(
            "fits", col("fits") + shiftleft(fits_parent.cast("bigint"), level + 1)
        )
    return jobs


def _top_down_pass(jobs: DataFrame, levels: range, *partition_cols: str) -> DataFrame:
    """Refine `slot`, the start of the interval in which the job is scheduled, halving the interval at each level."""
    slot, release = col("slot"), col("release")
    for level in reversed(levels):
        half_size = 1 << level
        is_first_half_candidate = (release < slot) | (
            (release < slot + half_size) & _is_bit_set("fits", level)
        )
        is_selected = _ranks_in_top_n(
            half_size, is_first_half_candidate, *partition_cols, "slot"
        )
        jobs = jobs.withColumn(
            "slot", when(is_selected, slot).otherwise(slot + half_size)
        )
    return jobs


def _ranks_in_top_n(
    n: int, is_candidate: Column, *partition_cols: Column | str
) -> Column:
    """Return whether a job is among the `n` highest-priority candidates in its window partition."""
    priority_window = Window.partitionBy(*partition_cols).orderBy(
        "deadline", asc_nulls_last("lane"), "turn"
    )
    running_window = priority_window.rowsBetween(Window.unboundedPreceding, 0)
    return is_candidate & (
        F.sum(when(is_candidate, col("count"))).over(running_window) <= n
    )


def _is_bit_set(col_name: str, position: int) -> Column:
    return getbit(col_name, lit(position)) == 1
