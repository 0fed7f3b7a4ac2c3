"""Test that iterative models shuffle their large input table only once and do not use broadcasts."""

import re

import pytest

from tests.support import (
    make_dataframe,
    capture_write_plans,
    settings,
    make_match_row,
    values,
    write_tables,
)
from touchline.plans.models.goals import (
    TEST_START,
    fit_goals_model,
    season_points_forecast,
    team_goals_model,
)
from touchline.plans.models.margin_ratings import compute_margin_ratings
from touchline.tables import FACT_MATCHES


def round_robin(kickoff, first_id=0):
    pairs = [(home, away) for home in range(4) for away in range(4) if home != away]
    return [
        make_match_row(match_id, *pair, (pair[0], 1), kickoff)
        for match_id, pair in enumerate(pairs, first_id)
    ]


def assert_pairs_not_shuffled(plans):
    iteration_plans = [plan for plan in plans if "InMemoryTableScan" in plan]
    assert len(iteration_plans) > 1
    for plan in iteration_plans:
        assert "Broadcast" not in plan
        assert not re.search(
            r"Exchange .*\n(.*(Project|Filter) .*\n)*.*InMemoryTableScan", plan
        )


def test_goals_model_shuffles_team_pairs_once(spark, warehouse, monkeypatch):
    plans = capture_write_plans(monkeypatch)
    fit_goals_model(
        make_dataframe(spark, FACT_MATCHES, round_robin("2023-09-02 15:00")),
        TEST_START,
        warehouse,
    )
    assert_pairs_not_shuffled(plans)


def test_points_forecast_shuffles_team_pairs_once(spark, tmp_path, monkeypatch):
    matches = round_robin("2023-09-02 15:00") + round_robin(
        "2024-03-02 15:00", first_id=100
    )
    input_dir = write_tables(tmp_path, {FACT_MATCHES: matches})
    plans = capture_write_plans(monkeypatch)
    forecast_df = season_points_forecast(spark, input_dir)
    assert values(forecast_df, "team_id", "played_before", "remaining") == [
        (team, 6, 6) for team in range(4)
    ]
    assert_pairs_not_shuffled(plans)


@pytest.mark.parametrize(
    ("job", "rows"), [(season_points_forecast, 4), (team_goals_model, 12)]
)
def test_team_pairs_are_not_reshuffled_when_shuffle_partitions_exceed_cores(
    spark, tmp_path, monkeypatch, job, rows
):
    matches = round_robin("2023-09-02 15:00") + round_robin(
        "2024-08-03 15:00", first_id=100
    )
    input_dir = write_tables(tmp_path, {FACT_MATCHES: matches})
    plans = capture_write_plans(monkeypatch)
    with settings(
        spark,
        {
            "spark.sql.shuffle.partitions": str(
                spark.sparkContext.defaultParallelism + 1
            )
        },
    ):
        assert job(spark, input_dir).count() == rows
    assert_pairs_not_shuffled(plans)


def test_margin_ratings_are_never_broadcast(spark, monkeypatch):
    plans = capture_write_plans(monkeypatch)
    compute_margin_ratings(
        make_dataframe(spark, FACT_MATCHES, round_robin("2023-09-02 15:00"))
    )
    assert "Broadcast" not in "".join(plans)
    assert_pairs_not_shuffled(plans)
