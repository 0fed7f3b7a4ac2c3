"""Previews of the raw feed: available competitions and the top teams in their standings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    col,
    desc,
    get,
    max_by,
    posexplode,
    struct,
    when,
)

from touchline.feeds import RAW_LOOKUPS, STANDINGS
from touchline.operators.documents import (
    build_array_type,
    build_struct_type,
    with_parsed_document,
)
from touchline.operators.flatten import spread
from touchline.operators.keyed import first_per_key, filter_not_null
from touchline.sources.warehouse import read_table
from touchline.tables import BIGINT, INT, TEXT

_COMPETITION_FIELDS = {"id": BIGINT, "code": TEXT, "name": TEXT, "area.name": TEXT}
_COMPETITION_LOOKUP_SCHEMA = build_struct_type(
    {**_COMPETITION_FIELDS, "competitions": build_array_type(_COMPETITION_FIELDS)}
)
_STANDINGS_PREVIEW_SCHEMA = build_struct_type(
    {
        "competition.name": TEXT,
        "season.startDate": TEXT,
        "season.endDate": TEXT,
        "standings": build_array_type(
            {
                "table": build_array_type(
                    {"position": INT, "team.name": TEXT, "points": INT}
                )
            }
        ),
    }
)


def get_latest_competitions(lookups: DataFrame) -> DataFrame:
    """Return the latest record for each competition across the list and detail endpoints."""
    endpoint = col("endpoint")
    document = col("document")
    is_list = endpoint == "competitions"
    responses = lookups.where(
        is_list | endpoint.startswith("competitions/")
    ).dropDuplicates(list(RAW_LOOKUPS.key))
    detail_array = array(
        struct(
            *(
                document[key].alias(key)
                for key in build_struct_type(_COMPETITION_FIELDS).names
            )
        )
    )
    observations = (
        with_parsed_document(responses, _COMPETITION_LOOKUP_SCHEMA)
        .select(
            "endpoint",
            "run_at",
            posexplode(when(is_list, document["competitions"]).otherwise(detail_array)),
        )
        .withColumn("competition_id", col("col.id"))
    )
    attributes = struct(
        "col.code",
        col("col.name").alias("competition_name"),
        col("col.area.name").alias("country"),
    )
    return (
        filter_not_null(observations, "competition_id")
        .groupBy("competition_id")
        .agg(
            max_by(attributes, struct("run_at", "endpoint", -col("pos"))).alias(
                "newest"
            ),
            F.count("*").alias("sightings"),
            F.min("run_at").alias("first_seen"),
            F.max("run_at").alias("last_seen"),
        )
        .select("competition_id", "newest.*", "sightings", "first_seen", "last_seen")
    )


def get_standings_leaders(responses: DataFrame, count: int = 5) -> DataFrame:
    """Return the first `count` standings entries per competition code, in feed order.

    Entries come from the first table of the latest response in which that table is non-empty.
    """
    previews = with_parsed_document(
        spread(responses), _STANDINGS_PREVIEW_SCHEMA
    ).select(
        "competition_code",
        "run_at",
        col("document.competition.name").alias("competition_name"),
        col("document.season.startDate").alias("season_start"),
        col("document.season.endDate").alias("season_end"),
        F.slice(get("document.standings", 0)["table"], 1, count).alias("leaders"),
    )
    latest = first_per_key(
        previews.where(array_size("leaders") > 0),
        ["competition_code"],
        [desc("run_at")],
    )
    return latest.select("*", posexplode("leaders")).select(
        "competition_code",
        (col("pos") + 1).alias("entry_no"),
        "run_at",
        "competition_name",
        "season_start",
        "season_end",
        "col.position",
        col("col.team.name").alias("team_name"),
        "col.points",
    )


def competition_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current list of competitions, with code, name and country.

    The result has one row per competition id in the lookup responses. Attributes come from the latest observation,
    while `first_seen` and `last_seen` span all observations. Error responses have no id and are filtered out.
    """
    return get_latest_competitions(read_table(spark, data_dir, RAW_LOOKUPS))


def standings_top_five(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five teams in each competition's latest raw standings.

    This is a smoke check of the feed that does not need a warehouse. The provider's order is preserved, and missing
    values stay null.
    """
    return get_standings_leaders(read_table(spark, data_dir, STANDINGS.raw), count=5)
