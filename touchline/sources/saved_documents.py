"""Read raw responses saved by an external tool, one JSON document per file:

    <folder>/<dataset>/competition_code=<code>/<run>.json
    <folder>/matches/competition_code=<code>/<run>_<season>.json

`<run>` is the run timestamp, such as 20250301T060000Z. Files may contain multiline or malformed JSON.
Small files are slow to list and open, so prefer the raw tables or a landing directory for all but small feeds.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    lit,
    raise_error,
    regexp_extract,
    try_to_timestamp,
)

from touchline.feeds import Feed

_FILE_NAME_PATTERN = r"\A(\d{8}T\d{6}Z)(?:_(\d{4}))?\.json\z"
_RUN_TIMESTAMP_FORMAT = "yyyyMMdd'T'HHmmssX"


def read_documents(
    spark: SparkSession,
    folder: str,
    feed: Feed,
    competitions: Sequence[str] | None = None,
) -> DataFrame:
    """Read saved documents into the feed's raw table schema, pruning partitions to `competitions` if given."""
    reader = spark.read.schema("value string, competition_code string")
    files = reader.text(
        f"{folder}/{feed.name}", wholetext=True, pathGlobFilter="*.json"
    )
    if competitions is not None:
        files = files.where(col("competition_code").isin(*competitions))

    file_name = col("_metadata.file_name")
    run_at = try_to_timestamp(
        regexp_extract(file_name, _FILE_NAME_PATTERN, 1), lit(_RUN_TIMESTAMP_FORMAT)
    )
    file_name_error = raise_error(
        concat(lit("Not named after the time of its run: "), "_metadata.file_path")
    )
    columns = {
        "run_at": coalesce(run_at, file_name_error),
        "season": regexp_extract(file_name, _FILE_NAME_PATTERN, 2).try_cast("int"),
        "body": col("value"),
    }
    return files.withColumns(columns).select(*feed.raw.columns)
