"""Extract and transform validation checks that a response must pass before it is loaded."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_contains,
    array_size,
    bool_or,
    coalesce,
    col,
    concat,
    concat_ws,
    flatten,
    json_object_keys,
    lit,
    nullif,
    when,
)

from touchline.feeds import FEEDS, PULL_KEY, Feed
from touchline.operators.documents import (
    build_body_schema,
    extract_field,
    with_parsed_document,
)
from touchline.operators.keyed import union_with_label

OK = "ok"


def validate_responses(responses: DataFrame, feed: Feed) -> DataFrame:
    """Parse and validate each response. All checks are row-level, so no shuffle is needed.

    Adds `document` and
    - `extract_verdict` ('not_object', 'missing_key', 'empty_list' or 'ok') with `records`, the list's length;
    - `transform_verdict` ('no_rows', 'null_id' or 'ok') with `row_count` and `null_ids`, both counting entries;
    - `verdict`, the first of the two that is not 'ok'. A response is valid if this is 'ok'.
    """
    items = col("document")[feed.name]
    entries = (
        flatten(array_compact(items[feed.inner_list])) if feed.inner_list else items
    )
    (id_field,) = feed.only().entry
    null_id_entries = F.filter(
        entries, lambda entry: extract_field(id_field, feed.table, entry).isNull()
    )
    counts = {
        "records": _length(items),
        "row_count": _length(entries),
        "null_ids": _length(null_id_entries),
    }

    extract_verdict = (
        when(col("records") > 0, OK)
        .when(col("document").isNull(), "not_object")
        .when(array_contains(json_object_keys("body"), feed.name), "empty_list")
        .otherwise("missing_key")
    )
    transform_verdict = (
        when(col("row_count") == 0, "no_rows")
        .when(col("null_ids") > 0, "null_id")
        .otherwise(OK)
    )
    verdict_columns = {
        "extract_verdict": extract_verdict,
        "transform_verdict": transform_verdict,
        "verdict": when(col("records") > 0, transform_verdict).otherwise(
            extract_verdict
        ),
    }
    return (
        with_parsed_document(responses, build_body_schema(feed))
        .withColumns(counts)
        .withColumns(verdict_columns)
    )


def is_valid() -> Column:
    return col("verdict") == OK


def validate_pulls(verdicts: Mapping[Feed, DataFrame]) -> DataFrame:
    """Aggregate the response-level `verdict` values into one validation result per pull.

    `reason` lists the missing and invalid responses, e.g. 'teams: not_object, scorers: no_response'. It is null for a
    valid pull.
    """
    responses = union_with_label(
        "dataset",
        {feed.name: verdicts[feed].select(*PULL_KEY, "verdict") for feed in FEEDS},
    )
    errors = []
    for feed in FEEDS:
        is_from_feed = col("dataset") == feed.name
        error = when(
            bool_or(is_from_feed),
            F.min(when(is_from_feed & ~is_valid(), col("verdict"))),
        )
        errors.append(concat(lit(f"{feed.name}: "), error.otherwise("no_response")))
    return responses.groupBy(*PULL_KEY).agg(
        nullif(concat_ws(", ", *errors), lit("")).alias("reason")
    )


def _length(items: Column) -> Column:
    return coalesce(array_size(items), lit(0))
