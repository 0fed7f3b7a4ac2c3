"""Read and write a JSON Lines landing directory with one subdirectory per dataset.

A file per response would mean billions of files, and a partition per competition millions of directories. Each line
therefore holds one response, with its body stored as a string to preserve malformed payloads. Competitions are
hashed into a fixed number of `shard=` partitions, and matches are also partitioned by `season=`, so reads of a few
competitions or a single season benefit from partition pruning.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, pmod, xxhash64

from touchline.feeds import Feed
from touchline.operators.flatten import deduplicate_responses
from touchline.operators.keyed import filter_not_null
from touchline.tables import INT

_NUM_SHARDS = 8
_JSON_OPTIONS = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}


def write_landing(responses: DataFrame, feed: Feed, folder: str) -> None:
    """Append deduplicated responses with a non-null body to the landing directory."""
    sharded = deduplicate_responses(filter_not_null(responses, "body")).withColumn(
        "shard", _shard_id("competition_code")
    )
    partition_columns = [
        name for name in ("season", "shard") if name in sharded.columns
    ]
    sharded.write.options(**_JSON_OPTIONS).partitionBy(*partition_columns).json(
        f"{folder}/{feed.name}", mode="append"
    )


def read_landing(
    spark: SparkSession,
    folder: str,
    feed: Feed,
    competitions: Sequence[str] | None = None,
    season: int | None = None,
) -> DataFrame:
    """Read landed responses using the feed's raw table schema. `season` applies to matches only."""
    reader = spark.read.schema(feed.raw.schema.add("shard", INT)).options(
        mode="FAILFAST", **_JSON_OPTIONS
    )
    responses = reader.json(f"{folder}/{feed.name}")
    if competitions is not None:
        shards = [_shard_id(lit(code)) for code in competitions]
        responses = responses.where(
            col("shard").isin(shards) & col("competition_code").isin(*competitions)
        )
    if season is not None and "season" in feed.raw.columns:
        responses = responses.where(col("season") == season)
    return responses.select(*feed.raw.columns)


def _shard_id(code: Column | str) -> Column:
    return pmod(xxhash64(code), lit(_NUM_SHARDS)).cast("int")
