"""Mix sources to target weights using proportionate-fair scheduling (Baruah, Cohen, Plaxton and Varvel, 1996).

Each source is shuffled into a single stream and split into equal-sized blocks. For a source with share `w`, block `k`
(0-based) is released at slot `floor(k / w)` and is due before slot `ceil((k + 1) / w)`. Each slot is assigned to the
released block with the earliest deadline. After any number of slots, each source therefore deviates from its target
share by less than one block, as long as it has blocks remaining.

With the default weights, every block of every source is scheduled. With explicit weights, the schedule has a period
equal to their sum, so only one period is computed. Everything runs in Spark SQL, with no Python on the executors.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    octet_length,
    posexplode,
    sequence,
    struct,
    try_divide,
    zeroifnull,
)

from touchline.functions.dates import floor_div
from touchline.llm.deadlines import earliest_deadline_first
from touchline.llm.frames import unique_column_name
from touchline.llm.offsets import shuffled_order, with_offset
from touchline.sources.scratch import ScratchSpace, materialize_with_metrics

MAX_PERIOD = 20_000
_TURNS_PER_ROW = 1024

Weights = Mapping[str | None, int]


def mix_sources(
    docs: DataFrame,
    weights: Weights | None = None,
    size: Column | None = None,
    block_size: int = 8192,
    max_epochs: int = 1,
    seed: int = 0,
) -> DataFrame:
    """Assign each document a position in a mixture of the sources, ordered by `slot`, then `source_offset`.

    `weights` maps sources to integers that sum to at most `MAX_PERIOD`. If given, the mixture ends at the first slot
    whose source has been read `max_epochs` times. By default, any number of sources are weighted by their exact size,
    capped at the average source size. The mixture then holds `max_epochs` times that amount of each, rounded up to
    whole blocks, so only above-average sources are downsampled. `size` is the document size, by default UTF-8 bytes
    plus 1; nulls and values below 1 count as 1. The following columns are added:

    - `size`, and `source_offset`, the document's start offset in its source's stream;
    - `block`, the block containing that offset, with its `release`, `deadline` and `slot`;
    - `target_share` of the source, and `in_mixture`, which is false for documents left unused at the end;
    - `epoch`: every input row appears once with 0, and again for each additional epoch that the mixture uses.

    Null is treated as a regular source. Documents from an unweighted source have no slot and are not in the mixture.
    A weighted source without documents is skipped, and the others keep their ratios. Deadline ties are broken by
    source name. Duplicate rows are adjacent, and a long document can span several blocks of its source.
    """
    if block_size < 1 or max_epochs < 1:
        raise ValueError("block_size and max_epochs must be at least 1")
    source = col("source").cast("string")
    doc_size = octet_length("text") + 1 if size is None else size
    sized_docs = docs.withColumn("size", greatest(doc_size.cast("bigint"), lit(1)))
    source_sizes = sized_docs.groupBy(source.alias("source")).agg(
        F.sum("size").alias("supply")
    )
    if weights is None:
        lanes, total_weight = _balanced_lanes(source_sizes, block_size, max_epochs)
        schedule = _build_schedule(lanes, total_weight)
    else:
        lanes, lane_weights = _weighted_lanes(source_sizes, weights)
        schedule, total_weight = period_schedule(docs.sparkSession, lane_weights), sum(
            lane_weights
        )

    lane_col, turn_col = (unique_column_name(docs, name) for name in ("lane", "turn"))
    lanes, schedule = lanes.select(struct("*").alias(lane_col)), schedule.select(
        struct("*").alias(turn_col)
    )
    lane = col(lane_col)
    turn = col(turn_col)
    block = col("block")

    def with_slot(blocks: DataFrame) -> DataFrame:
        join_condition = turn["lane"].eqNullSafe(lane["lane"]) & (
            turn["turn"] == block % lane["turns"]
        )
        slot = floor_div(block, lane["turns"]) * total_weight + turn["slot"]
        return (
            blocks.join(schedule, join_condition, "left")
            .withColumn("slot", slot)
            .drop(turn_col)
        )

    if weights is None:
        in_mixture = block < _ceil_div(lane["weight"] * max_epochs, block_size)
    else:
        cutoff_blocks = lanes.withColumn(
            "block", _ceil_div(lane["supply"] * max_epochs, block_size)
        )
        in_mixture = col("slot") < (
            with_slot(cutoff_blocks).agg(F.min("slot")).first()[0] or 0
        )

    blocks = (
        with_offset(
            sized_docs, "source_offset", source, shuffled_order(docs, seed), col("size")
        )
        .join(lanes, source.eqNullSafe(lane["source"]), "left")
        .withColumn("epoch", explode(lit(list(range(max_epochs)))))
        .withColumn(
            "source_offset",
            col("source_offset") + col("epoch") * zeroifnull(lane["supply"]),
        )
        .withColumn("block", floor_div(col("source_offset"), block_size))
        .withColumns(_release_and_deadline(block, lane["weight"], total_weight))
    )
    mixture = with_slot(blocks).withColumns(
        {
            "target_share": zeroifnull(try_divide(lane["weight"], lit(total_weight))),
            "in_mixture": coalesce(in_mixture, lit(False)),
        }
    )
    return mixture.where(col("in_mixture") | (col("epoch") == 0)).drop(lane_col)


def period_schedule(spark: SparkSession, weights: list[int]) -> DataFrame:
    """Build one earliest-deadline-first period: the `slot` for each `turn` of each `lane` (an index into `weights`)."""
    return _build_schedule(_period_lanes(spark, weights), sum(weights))


def _build_schedule(lanes: DataFrame, total_weight: int) -> DataFrame:
    """Assign slots to the first `turns` blocks of each `lane`, whose share is `weight / total_weight`."""
    chunk_start = col("first")
    last_turn = col("turns") - 1
    chunks = lanes.withColumn(
        "first", explode(sequence(lit(0), last_turn, lit(_TURNS_PER_ROW)))
    )
    turn = explode(
        sequence(chunk_start, least(chunk_start + _TURNS_PER_ROW - 1, last_turn))
    )
    num_partitions = lanes.sparkSession.sparkContext.defaultParallelism
    turns = chunks.repartition(num_partitions, "lane", "first").select(
        "lane", "weight", turn.alias("turn")
    )
    jobs = turns.withColumns(
        _release_and_deadline(col("turn"), col("weight"), total_weight)
    )
    return earliest_deadline_first(jobs.drop("weight"))


def _release_and_deadline(
    block: Column, weight: Column, total_weight: int
) -> dict[str, Column]:
    # Use a decimal because the block index times the corpus size in bytes can overflow 64 bits.
    start = block.cast("decimal(19, 0)") * total_weight
    return {
        "release": floor_div(start, weight),
        "deadline": _ceil_div(start + total_weight, weight),
    }


def _period_lanes(spark: SparkSession, weights: list[int]) -> DataFrame:
    lanes = spark.range(1).select(
        posexplode(lit(weights).cast("array<bigint>")).alias("lane", "weight")
    )
    return lanes.withColumn("turns", col("weight"))


def _weighted_lanes(
    source_sizes: DataFrame, weights: Weights
) -> tuple[DataFrame, list[int]]:
    """Return one lane per non-empty source with a positive weight, and those weights in lane order."""
    if (
        any(weight < 0 or weight != int(weight) for weight in weights.values())
        or sum(weights.values()) > MAX_PERIOD
    ):
        raise ValueError(
            f"Weights must be whole numbers from 0 that add up to at most {MAX_PERIOD}"
        )
    selected_sources = source_sizes.where(
        col("source").isNull()
        | col("source").isin([name for name in weights if weights[name]])
    )
    size_by_source = {
        name: size for name, size in selected_sources.collect() if weights.get(name)
    }
    source_names = sorted(size_by_source, key=lambda name: (name is None, name))
    lane_weights = [int(weights[name]) for name in source_names]
    source_cols = {
        "source": lit(source_names).cast("array<string>")[col("lane")],
        "supply": lit([size_by_source[name] for name in source_names]).cast(
            "array<bigint>"
        )[col("lane")],
    }
    return (
        _period_lanes(source_sizes.sparkSession, lane_weights).withColumns(source_cols),
        lane_weights,
    )


def _balanced_lanes(
    source_sizes: DataFrame, block_size: int, max_epochs: int
) -> tuple[DataFrame, int]:
    """Return one lane per source, with one turn per block, and the total weight of the lanes."""
    with ScratchSpace(source_sizes.sparkSession) as scratch:
        source_sizes, metrics = scratch.save_measured(
            source_sizes, average=avg("supply")
        )
        weight = least("supply", lit(round(metrics["average"] or 0)))
        num_blocks = _ceil_div(greatest("supply", weight * max_epochs), block_size)
        lanes = source_sizes.withColumns(
            {"lane": col("source"), "weight": weight, "turns": num_blocks}
        )
        lanes, metrics = materialize_with_metrics(lanes, total=F.sum("weight"))
    return lanes, metrics["total"] or 0


def _ceil_div(dividend: Column, divisor: Column | int) -> Column:
    return floor_div(dividend + divisor - 1, divisor)
