"""Data quality checks on raw responses: load validation, table constraints, freshness, dates and schema drift."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_size,
    broadcast,
    call_function,
    col,
    count_if,
    explode,
    flatten,
    inline,
    isnull,
    lit,
    max_by,
    posexplode_outer,
    struct,
    unix_micros,
    when,
    zeroifnull,
)
from pyspark.sql.types import ArrayType, MapType

from touchline.feeds import MATCHES, PULL_KEY, Feed
from touchline.functions.dates import MICROS_PER_HOUR, floor_div, to_utc_date
from touchline.operators.documents import (
    build_array_type,
    build_struct_type,
    with_parsed_document,
)
from touchline.operators.flatten import (
    explode_all_entries,
    deduplicate_responses,
    entry_order_columns,
    spread,
)
from touchline.operators.keyed import union_with_label, skew_join, filter_not_null
from touchline.operators.validation import OK, validate_pulls, validate_responses
from touchline.session import run_concurrently
from touchline.sources.responses import read_feeds
from touchline.sources.scratch import materialize
from touchline.sources.warehouse import (
    ParquetWarehouse,
    get_output_warehouse,
    read_table,
)
from touchline.tables import INT, TEXT, Table

_VIOLATIONS_TYPE = build_array_type({"column_name": TEXT, "rule": TEXT, "length": INT})


def get_response_verdicts(
    responses: Mapping[Feed, DataFrame], *columns: str
) -> DataFrame:
    """Select `columns` from `validate_responses` for each response, deduplicating after the bodies are dropped."""
    validated = {
        feed.name: validate_responses(spread(df), feed.only()).select(
            *PULL_KEY, *columns
        )
        for feed, df in responses.items()
    }
    return union_with_label("dataset", validated).distinct()


def compute_pull_freshness(responses: Mapping[Feed, DataFrame]) -> DataFrame:
    """Return each competition's last successful pull, its lag behind the latest run, and the failures since."""
    verdicts = {
        feed: validate_responses(spread(df), feed.only())
        for feed, df in responses.items()
    }
    pulls = materialize(validate_pulls(verdicts))
    run_at = col("run_at")
    last_passed_at = col("last_passed_at")
    passed = (
        pulls.where(isnull("reason"))
        .groupBy("competition_code")
        .agg(F.max(run_at).alias("last_passed_at"))
    )
    latest_run = pulls.select(F.max(unix_micros(run_at))).scalar()
    return (
        skew_join(pulls, passed, ["competition_code"], "left")
        .groupBy("competition_code")
        .agg(
            F.count("*").alias("pulls"),
            F.count("reason").alias("failed"),
            F.max(run_at).alias("last_run_at"),
            max_by("reason", run_at).alias("last_run_fault"),
            F.max(last_passed_at).alias("last_passed_at"),
            count_if(last_passed_at.isNull() | (run_at > last_passed_at)).alias(
                "failed_since"
            ),
        )
        .withColumn(
            "hours_behind",
            floor_div(latest_run - unix_micros(last_passed_at), MICROS_PER_HOUR),
        )
    )


def with_violations(entries: DataFrame, feed: Feed) -> DataFrame:
    """Add a `violations` array of the length and primary key constraints each row violates (empty if valid).

    `entries` must come from deduplicated responses.
    """

    def build_check(
        column: str, rule: str, failed: Column, length: Column | None = None
    ) -> Column:
        return when(
            failed,
            struct(lit(column), lit(rule), lit(length)).cast(
                _VIOLATIONS_TYPE.elementType
            ),
        )

    checks = [
        build_check(column, "too_long", F.length(column) > limit, F.length(column))
        for column, limit in feed.table.length_limits.items()
    ]
    (key,) = feed.table.key
    if key in entries.columns:
        row_number = F.row_number().over(
            Window.partitionBy(*PULL_KEY, key).orderBy("entry_no")
        )
        checks.append(build_check(key, "null_key", col(key).isNull()))
        checks.append(
            build_check(key, "repeated_key", col(key).isNotNull() & (row_number > 1))
        )
    return entries.withColumn("violations", array(checks)).withColumn(
        "violations", array_compact("violations")
    )


def build_rejects_table(feed: Feed) -> Table:
    """Define a feed's quarantine table: each row's position in the response, untruncated columns and violations."""
    order_columns = dict.fromkeys(entry_order_columns(feed), INT)
    data_columns = {
        name: feed.table.type_of(name) for name in feed.table.columns if name != "id"
    }
    columns = {
        "competition_code": TEXT,
        **order_columns,
        **data_columns,
        "violations": _VIOLATIONS_TYPE,
    }
    return Table(
        f"{feed.table.name}_rejects",
        ("competition_code", "loaded_at", *order_columns),
        columns,
    )


def quarantine_violations(
    responses: Mapping[Feed, DataFrame], warehouse: ParquetWarehouse
) -> DataFrame:
    """Write invalid rows to each feed's rejects table and count violations per response, column and rule."""

    def quarantine_feed(feed: Feed) -> DataFrame:
        table = build_rejects_table(feed)
        entries = with_violations(
            explode_all_entries(deduplicate_responses(responses[feed]), feed), feed
        )
        rejects = warehouse.merge(
            table, entries.where(array_size("violations") > 0).select(*table.columns)
        ).written
        return rejects.select(
            "competition_code", col("loaded_at").alias("run_at"), inline("violations")
        )

    violations = run_concurrently(warehouse.spark, quarantine_feed, responses)
    return (
        union_with_label("dataset", {feed.name: df for feed, df in violations.items()})
        .groupBy("dataset", *PULL_KEY, "column_name", "rule")
        .agg(F.count("*").alias("violations"), F.max("length").alias("max_length"))
    )


def profile_kickoff_quality(responses: DataFrame) -> DataFrame:
    """Count kick-off strings per competition that are missing, valid, invalid or offset to another UTC date."""
    raw_date = col("utc_date")
    match_date = col("match_date")
    counts = {
        "entries": F.count("*"),
        "missing": count_if(raw_date.isNull()),
        "valid": F.count(match_date),
        "invalid": count_if(raw_date.isNotNull() & match_date.isNull()),
        "shifted": count_if(match_date != to_utc_date("match_timestamp")),
    }
    # Duplicate responses add identical counts. Divide by the delivery count to avoid shuffling bodies to deduplicate.
    delivery_count = count_if(col("entry_no") == 1)
    return (
        explode_all_entries(spread(responses), MATCHES.only("utc_date"))
        .groupBy(*PULL_KEY)
        .agg(
            *(
                call_function("div", count, delivery_count).alias(name)
                for name, count in counts.items()
            ),
            F.min(match_date).alias("first_date"),
            F.max(match_date).alias("last_date"),
        )
        .groupBy("competition_code")
        .agg(
            *(F.sum(name).alias(name) for name in counts),
            F.min("first_date").alias("first_date"),
            F.max("last_date").alias("last_date"),
        )
    )


def profile_key_presence(responses: Mapping[Feed, DataFrame]) -> DataFrame:
    """Return non-null, null and absent counts and first/last seen times for every entry field, known or not."""
    fields = union_with_label(
        "dataset",
        {feed.name: _explode_entry_fields(df, feed) for feed, df in responses.items()},
    )
    counts = materialize(
        fields.groupBy("dataset", col("key").alias("field")).agg(
            F.count("value").alias("filled"),
            count_if(col("value").isNull()).alias("explicit_null"),
            count_if(zeroifnull("pos") == 0).alias("first_in_entry"),
            F.min("run_at").alias("first_seen"),
            F.max("run_at").alias("last_seen"),
        )
    )
    # Safe to broadcast: at most one row for each of the four datasets.
    entries_per_dataset = counts.groupBy("dataset").agg(
        F.sum("first_in_entry").alias("entries")
    )
    absent = col("entries") - col("filled") - col("explicit_null")
    return (
        filter_not_null(counts, "field")
        .join(broadcast(entries_per_dataset), "dataset")
        .select(
            "dataset",
            "field",
            "filled",
            "explicit_null",
            absent.alias("absent"),
            "first_seen",
            "last_seen",
        )
    )


def _explode_entry_fields(responses: DataFrame, feed: Feed) -> DataFrame:
    """Explode each entry into one (`pos`, `key`, `value`) row per field, or a row of nulls if it has no fields."""
    list_type = ArrayType(MapType(TEXT, TEXT))
    entries = col("document")[feed.name]
    if feed.inner_list:
        list_type = build_array_type({feed.inner_list: list_type})
        entries = flatten(array_compact(entries[feed.inner_list]))
    return (
        with_parsed_document(
            deduplicate_responses(responses), build_struct_type({feed.name: list_type})
        )
        .select("run_at", explode(entries).alias("entry"))
        .select("run_at", posexplode_outer("entry"))
    )


def extract_checkpoint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each response is a JSON object with a non-empty list under its dataset's name.

    This is the first validation step of every load, reported per distinct response. It catches missing bodies, error
    pages, truncated bodies and empty results. See `validate_responses` for the possible verdicts.
    """
    verdicts = get_response_verdicts(
        read_feeds(spark, data_dir), "extract_verdict", "records"
    )
    return verdicts.withColumnRenamed("extract_verdict", "verdict")


def transform_checkpoint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each response that passed extraction yields at least one row and no null ids.

    This is the second validation step of every load. A null id never matches a stored key, so every run would append
    the row again. Duplicate ids are allowed because a load keeps only the first occurrence.
    """
    columns = ("extract_verdict", "row_count", "null_ids", "transform_verdict")
    return (
        get_response_verdicts(read_feeds(spark, data_dir), *columns)
        .where(col("extract_verdict") == OK)
        .select(
            "dataset",
            *PULL_KEY,
            col("row_count").cast("bigint"),
            col("null_ids").cast("bigint"),
            col("transform_verdict").alias("verdict"),
        )
    )


def feed_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which competitions have stale dashboard data because their latest pulls failed or are missing.

    Returns one row per competition code. `failed_since` counts the pulls after the last successful one, and
    `last_run_fault` is the latest pull's failure reason. `hours_behind` is measured against the latest run of the
    whole feed, and is null if the competition has no successful pull.
    """
    return compute_pull_freshness(read_feeds(spark, data_dir))


def table_constraint_check(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Quarantine and count incoming rows that violate length limits or primary key constraints.

    The rows are written untruncated to tables such as dim_teams_rejects. Returns one row per response, column and
    violated rule: 'too_long', 'null_key' or 'repeated_key'. Lengths are in code points.
    """
    return quarantine_violations(
        read_feeds(spark, data_dir), get_output_warehouse(spark, target)
    )


def match_date_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count kick-off strings that are missing, unparseable or have a date that differs from their UTC date.

    Returns one row per competition code. Loads convert unparseable strings to null dates instead of failing, so use
    this check to detect changes to the provider's date format.
    """
    return profile_kickoff_quality(read_table(spark, data_dir, MATCHES.raw))


def field_presence_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile schema drift: how often each field is populated, null or absent, and when it first appeared.

    Returns one row per dataset and top-level entry field. Loads ignore unknown fields and use defaults for absent
    ones, so a renamed field would otherwise go unnoticed.
    """
    return profile_key_presence(read_feeds(spark, data_dir))
