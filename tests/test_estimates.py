from collections import defaultdict
from math import ceil, floor

import pytest
from pyspark.sql.functions import col

from tests.support import assert_same_rows, index_by_key, read_table_rows
from touchline.plans.analysis import estimates
from touchline.sources.warehouse import read_table
from touchline.tables import DIM_SCORERS, STAR_SCHEMA, TEXT


def approx_count(count):
    return pytest.approx(count, abs=max(2, 0.05 * count) if count else 0)


def test_warehouse_profile_reports_column_statistics(spark, data_dir):
    profile = index_by_key(
        estimates.warehouse_profile(spark, data_dir), "table_name", "column_name"
    )
    for table in STAR_SCHEMA:
        rows = read_table_rows(data_dir, table)
        for column in table.columns:
            non_null = [row[column] for row in rows if row[column] is not None]
            is_text = table.type_of(column) == TEXT
            assert profile.pop((table.name, column)) == {
                "table_name": table.name,
                "column_name": column,
                "row_count": len(rows),
                "null_count": len(rows) - len(non_null),
                "empty_count": non_null.count("") if is_text else None,
                "max_length": (
                    max(map(len, non_null), default=None) if is_text else None
                ),
                "approx_distinct": approx_count(len(set(non_null))),
            }
    assert not profile


def test_approx_distinct_scorers_within_tolerance(spark, data_dir):
    groups = defaultdict(list)
    for row in read_table_rows(data_dir, DIM_SCORERS):
        nationality = row["nationality"]
        year = row["loaded_at"].year
        subtotals = [
            ("nationality", nationality, None),
            ("year", None, year),
            ("all", None, None),
        ]
        for key in ("nationality_year", nationality, year), *subtotals:
            groups[key].append(row["player_id"])
    estimated = index_by_key(
        estimates.approx_distinct_scorers(spark, data_dir),
        "level",
        "nationality",
        "year",
    )
    assert {
        key: (row["row_count"], row["approx_players"]) for key, row in estimated.items()
    } == {
        key: (len(players), approx_count(len(set(players))))
        for key, players in groups.items()
    }


def test_sketches_from_separate_loads_are_mergeable(spark, odd_dir):
    scorers = read_table(spark, odd_dir, DIM_SCORERS)
    is_early = col("id") < 2000
    early, late, full = map(
        estimates.player_sketches,
        (scorers.where(is_early), scorers.where(~is_early), scorers),
    )
    assert_same_rows(
        estimates.estimate_distinct_players(early.union(late)),
        estimates.estimate_distinct_players(full),
    )


def test_approx_percentiles_within_rank_tolerance(spark, data_dir):
    groups = defaultdict(list)
    for row in read_table_rows(data_dir, DIM_SCORERS):
        if row["goals"] is not None and (row["played_matches"] or 0) > 0:
            for key in ("competition", row["competition_id"]), ("all", None):
                groups[key].append(row["goals"] / row["played_matches"])
    estimated = index_by_key(
        estimates.approx_scoring_percentiles(spark, data_dir), "level", "competition_id"
    )
    assert estimated.keys() == groups.keys()

    for key, rates in groups.items():
        row = estimated[key]
        sorted_rates = sorted(rates)
        count = len(rates)
        assert row["value_count"] == count
        assert row["p25"] <= row["p50"] <= row["p75"] <= row["p95"]
        for percentile in (25, 50, 75, 95):
            min_rank = max(floor((percentile - 1) * count / 100), 1)
            max_rank = min(ceil((percentile + 1) * count / 100) + 1, count)
            assert (
                sorted_rates[min_rank - 1]
                <= row[f"p{percentile}"]
                <= sorted_rates[max_rank - 1]
            )
