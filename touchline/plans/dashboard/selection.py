"""Competition filters shared by all dashboard pages."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, max_by

from touchline.feeds import STANDINGS
from touchline.operators.documents import build_struct_type, with_parsed_document
from touchline.operators.keyed import filter_not_null
from touchline.sources.warehouse import read_table
from touchline.tables import BIGINT, Table

# Any mix of competition codes (e.g. 'PL') and ids. None selects all competitions.
Competitions = Sequence[str | int] | None


def get_competition_ids_by_code(
    standings_responses: DataFrame, codes: Sequence[str]
) -> dict[str, int]:
    """Map each code to its latest competition id in the raw responses, since the warehouse does not store codes."""
    responses = standings_responses.where(col("competition_code").isin(*codes))
    parsed = with_parsed_document(
        responses, build_struct_type({"competition.id": BIGINT})
    )
    grouped_by_code = filter_not_null(parsed, "document.competition.id").groupBy(
        "competition_code"
    )
    return dict(
        grouped_by_code.agg(max_by("document.competition.id", "run_at")).collect()
    )


def resolve_competition_ids(
    spark: SparkSession, data_dir: str, competitions: Competitions
) -> list[int] | None:
    """Resolve `competitions` to ids using the standings responses in `data_dir`. Unknown codes are dropped."""
    if competitions is None:
        return None
    codes = [code for code in competitions if isinstance(code, str)]
    ids_by_code = (
        get_competition_ids_by_code(read_table(spark, data_dir, STANDINGS.raw), codes)
        if codes
        else {}
    )
    return sorted({*competitions, *ids_by_code.values()}.difference(codes))


def filter_competitions(
    df: DataFrame, competition_ids: Sequence[int] | None
) -> DataFrame:
    """Filter to `competition_ids`, using literals to allow predicate pushdown. None keeps all rows."""
    return (
        df
        if competition_ids is None
        else df.where(col("competition_id").isin(*competition_ids))
    )


def read_selected(
    spark: SparkSession, data_dir: str, table: Table, competitions: Competitions
) -> DataFrame:
    return filter_competitions(
        read_table(spark, data_dir, table),
        resolve_competition_ids(spark, data_dir, competitions),
    )
