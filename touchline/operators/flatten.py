"""Flatten nested responses into warehouse rows.

The explode functions return one row per entry, with the mapped columns, `loaded_at` (the response's `run_at`), the
response's other columns and the entry's position: `entry_no`, preceded by `table_no` for nested arrays.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_position,
    col,
    collect_list,
    desc,
    get,
    octet_length,
    posexplode_outer,
    size,
    struct,
    zeroifnull,
)

from touchline.feeds import PULL_KEY, Feed
from touchline.functions.dates import (
    calendar_parts,
    parse_iso_timestamp,
    parse_local_date,
)
from touchline.operators.documents import extract_fields
from touchline.operators.keyed import first_per_key, hint_shuffle_if_large, skew_join
from touchline.operators.validation import validate_responses, is_valid
from touchline.sources.scratch import ScratchSpace

_BODY_BYTES_PER_TASK = 64 << 20


def response_key(df: DataFrame) -> list[str]:
    """Return the columns that identify a response: the pull key and, for matches, the requested `season`."""
    return [*PULL_KEY, "season"] if "season" in df.columns else [*PULL_KEY]


def pull_order_columns(entries: DataFrame) -> list[str]:
    """Return the sort columns for entries within a pull. The current season (null) sorts before past seasons."""
    return [*response_key(entries)[len(PULL_KEY) :], "entry_no"]


def deduplicate_responses(responses: DataFrame) -> DataFrame:
    """Drop duplicate responses. This shuffles the bodies, so jobs unaffected by duplicates use `spread` instead.

    Tasks sort the bodies uncompressed, at many times the shuffle size that Spark sees. The partition count is
    therefore based on the uncompressed size.
    """
    (total_bytes,) = responses.select(zeroifnull(F.sum(octet_length("body")))).first()
    num_partitions = max(
        responses.sparkSession.sparkContext.defaultParallelism,
        1 + total_bytes // _BODY_BYTES_PER_TASK,
    )
    # Duplicates are rare, so sorting the bodies for map-side deduplication would cost more than it saves.
    return responses.repartition(
        num_partitions, *response_key(responses)
    ).dropDuplicates(response_key(responses))


def get_responses_for_pulls(
    responses: DataFrame, pulls: DataFrame, element_count: int | None = None
) -> DataFrame:
    """Return the deduplicated responses joined to `pulls`, which must be materialized and have one row per pull.

    If `pulls` has array columns, `element_count` is their total number of elements.
    """
    pulls = hint_shuffle_if_large(
        pulls, pulls.count() if element_count is None else element_count, "shuffle_hash"
    )
    return skew_join(responses, pulls, PULL_KEY).dropDuplicates(response_key(responses))


def spread(responses: DataFrame) -> DataFrame:
    """Repartition if needed to parse on all cores. Bodies compress so well that a day's feed may be one scan task."""
    parallelism = responses.sparkSession.sparkContext.defaultParallelism
    return (
        responses.repartition(parallelism)
        if 2 * responses.rdd.getNumPartitions() <= parallelism
        else responses
    )


def entry_order_columns(feed: Feed) -> list[str]:
    """Return the sort columns for entries within a response."""
    return ["table_no", "entry_no"] if feed.inner_list else ["entry_no"]


def explode_entries_with_verdict(responses: DataFrame, feed: Feed) -> DataFrame:
    """Explode entries with their response's `verdict`. An empty or missing array yields a row with null `entry_no`."""
    document, item = col("document"), col("item")
    passthrough_cols = [name for name in responses.columns if name != "body"]
    envelope = extract_fields(feed.envelope, feed.table, document)
    df = (
        validate_responses(responses, feed)
        .withColumns(
            {**envelope, "loaded_at": col("run_at"), "items": document[feed.name]}
        )
        .select(*passthrough_cols, *envelope, "loaded_at", "verdict", "items")
    )
    if feed.inner_list:
        section = {
            **extract_fields(feed.section, feed.table, item),
            "items": item[feed.inner_list],
        }
        df = _explode_items(df, "table_no").withColumns(section).drop("item")
    df = (
        _explode_items(df, "entry_no")
        .withColumns(extract_fields(feed.entry, feed.table, item))
        .drop("item")
    )
    return _with_kickoff(df) if "utc_date" in df.columns else df


def explode_all_entries(responses: DataFrame, feed: Feed) -> DataFrame:
    """Explode the entries of every body that is a JSON object, whether or not it passes validation."""
    return (
        explode_entries_with_verdict(responses, feed)
        .where(col("entry_no").isNotNull())
        .drop("verdict")
    )


def explode_valid_entries(responses: DataFrame, feed: Feed) -> DataFrame:
    """Explode the entries of responses that pass both validation checkpoints."""
    return (
        explode_entries_with_verdict(responses, feed)
        .where(is_valid() & col("entry_no").isNotNull())
        .drop("verdict")
    )


def explode_selected_entries(
    responses: DataFrame,
    feed: Feed,
    selections: DataFrame,
    scratch: ScratchSpace,
    *passthrough_cols: str,
) -> DataFrame:
    """Explode the entries listed in `selections`, adding its `passthrough_cols`.

    `selections` identifies each entry once, by response key and `entry_no`. Responses with no selected entry are
    never parsed. The result is backed by a table in `scratch`.
    """
    # A pull has at most one selection per entry, so the collected array is smaller than its response bodies.
    by_pull = selections.groupBy(*PULL_KEY).agg(
        collect_list(struct(*pull_order_columns(selections), *passthrough_cols)).alias(
            "picks"
        )
    )
    by_pull, metrics = scratch.save_measured(
        by_pull, picks=zeroifnull(F.sum(size("picks")))
    )
    selected_responses = get_responses_for_pulls(responses, by_pull, metrics["picks"])
    if "season" in selections.columns:
        season_selections = F.filter(
            "picks", lambda selection: selection["season"].eqNullSafe(col("season"))
        )
        selected_responses = selected_responses.withColumn(
            "picks", season_selections
        ).where(size("picks") > 0)
    entries = explode_all_entries(
        selected_responses.withColumn("picked", col("picks.entry_no")), feed
    )
    selection = get("picks", array_position("picked", col("entry_no")).cast("int") - 1)
    return (
        entries.where(array_contains("picked", col("entry_no")))
        .select("*", *(selection[name].alias(name) for name in passthrough_cols))
        .drop("picks", "picked")
    )


def get_latest_entries(entries: DataFrame, key: str) -> DataFrame:
    """Return the latest entry per key by `run_at`, breaking ties by highest competition code, then pull order."""
    return first_per_key(
        entries,
        [key],
        [desc("run_at"), desc("competition_code"), *pull_order_columns(entries)],
    )


def _explode_items(df: DataFrame, position_col: str) -> DataFrame:
    """Explode the `items` array into one row per `item`, with its 1-based index in `position_col`."""
    exploded = df.select(
        "*", posexplode_outer("items").alias(position_col, "item")
    ).drop("items")
    return exploded.withColumn(position_col, col(position_col) + 1)


def _with_kickoff(matches: DataFrame) -> DataFrame:
    raw_date = col("utc_date")
    return (
        matches.withColumn("match_timestamp", parse_iso_timestamp(raw_date))
        .withColumn("match_date", parse_local_date(raw_date, col("match_timestamp")))
        .withColumns(calendar_parts("match_date"))
    )
