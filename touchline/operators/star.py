"""Dimension lookups that never drop or duplicate fact rows.

Broadcast hints are deliberately omitted: dim_teams grows with the data, so Spark broadcasts a dimension only while
it is small enough, and otherwise shuffles and splits hot keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from touchline.operators.keyed import first_per_key, skew_join


def join_team_attributes(
    rows: DataFrame, teams: DataFrame, team_col: str, **attributes: str
) -> DataFrame:
    """Left join dim_teams on `team_col`, adding the attributes given as `new_name="column"`."""
    aliased_cols = [
        col(column).alias(name)
        for name, column in {team_col: "team_id", **attributes}.items()
    ]
    return skew_join(rows, teams.select(aliased_cols), [team_col], "left")


def join_date_attributes(
    rows: DataFrame, dates: DataFrame, *attributes: str
) -> DataFrame:
    """Left join dim_dates `attributes` on `match_date`, replacing any existing columns with the same names."""
    date_lookup = first_per_key(dates, ["full_date"], ["date_id"]).select(
        col("full_date").alias("match_date"), *attributes
    )
    return skew_join(rows.drop(*attributes), date_lookup, ["match_date"], "left")
