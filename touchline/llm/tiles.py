"""Search the posting lists of an inverted index in bounded-size tiles, regardless of list length."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_union,
    ceil,
    col,
    count,
    count_if,
    explode,
    pmod,
    sequence,
    when,
    xxhash64,
)

from touchline.functions.dates import floor_div
from touchline.operators.keyed import skew_join

TILE_ENTRIES = 512

TileSearch = Callable[
    [pa.RecordBatch, np.ndarray], Iterator[tuple[np.ndarray, np.ndarray]]
]


def search_lists(
    entries: DataFrame,
    search: TileSearch,
    tile_entries: int = TILE_ENTRIES,
    with_tile: bool = False,
) -> DataFrame:
    """Return the distinct member pairs (`a` < `b`) that `search` finds in any posting list.

    Each entry has a `list`, a `member` and an `indexed` flag. All entries probe their list, but only indexed entries
    can be matched, so a long list with few indexed entries takes linear time. Each list is split into a grid of tiles
    in which every probe is paired with every indexed entry once. `search` receives complete tiles, where the `indexed`
    and `probes` flags give each row's role in its tile, and the rows' ascending tile indices. It yields pairs of row
    indices. If `with_tile` is set, each pair also includes the minimum `tile` it was found in.
    """
    list_sizes = entries.groupBy("list").agg(
        count("*").alias("entries"), count_if("indexed").alias("findable")
    )
    grids = list_sizes.where((col("entries") > 1) & (col("findable") > 0)).select(
        "list",
        ceil(col("findable") / tile_entries).alias("height"),
        ceil(col("entries") / tile_entries).alias("width"),
    )
    height = col("height")
    width = col("width")
    cell = col("cell")
    row, column = (pmod(xxhash64("member"), extent) for extent in (height, width))
    probe_cells = sequence(column, column + (height - 1) * width, width)
    indexed_cells = sequence(row * width, (row + 1) * width - 1)
    cells = when(col("indexed"), array_union(probe_cells, indexed_cells)).otherwise(
        probe_cells
    )
    exploded = skew_join(entries, grids, ["list"]).withColumn("cell", explode(cells))
    tiled = exploded.select(
        xxhash64("list", cell).alias("tile"),
        (col("indexed") & (floor_div(cell, width) == row)).alias("indexed"),
        (cell % width == column).alias("probes"),
        *entries.drop("list", "indexed").columns,
    )

    def search_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _rebatch_by_tile(batches):
            members = batch["member"].to_numpy()
            tile_ids = batch["tile"].to_numpy()
            for probe_idx, entry_idx in search(
                batch, np.unique(tile_ids, return_inverse=True)[1]
            ):
                endpoints = (members[probe_idx], members[entry_idx])
                tile_column = {"tile": tile_ids[probe_idx]} if with_tile else {}
                pairs = pa.table(
                    {
                        "a": np.minimum(*endpoints),
                        "b": np.maximum(*endpoints),
                        **tile_column,
                    }
                )
                pairs = pairs.filter(pa.array(endpoints[0] != endpoints[1]))
                yield from pairs.group_by(
                    pairs.column_names, use_threads=False
                ).aggregate([]).to_batches()

    partitioned = tiled.repartition("tile").sortWithinPartitions("tile")
    if with_tile:
        matches = partitioned.mapInArrow(
            search_tiles, "a bigint, b bigint, tile bigint"
        )
        return matches.groupBy("a", "b").agg(F.min("tile").alias("tile"))
    return partitioned.mapInArrow(search_tiles, "a bigint, b bigint").distinct()


def flagged_indices(batch: pa.RecordBatch, flag: str) -> np.ndarray:
    """Return the indices of the rows where the `flag` column is true."""
    return np.flatnonzero(batch[flag].to_numpy(zero_copy_only=False))


def _rebatch_by_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rebatch sorted input so that no tile spans multiple batches."""
    pending = []
    for batch in batches:
        combined = pa.concat_batches([*pending, batch])
        tile_ids = combined["tile"].to_numpy()
        last_tile_start = int(np.searchsorted(tile_ids, tile_ids[-1]))
        pending = [combined[last_tile_start:]]
        if last_tile_start:
            yield combined[:last_tile_start]
    yield from pending
