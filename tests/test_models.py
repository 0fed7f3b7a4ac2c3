from collections import defaultdict
from datetime import timedelta
from math import isfinite, log
from statistics import mean

import numpy as np
import pytest

from tests import brute_force
from tests.support import (
    assert_same_rows,
    index_by_key,
    run_reference_query,
    make_dataframe,
    collect_rows,
    make_match_row,
    read_table_rows,
    values,
    write_tables,
)
from touchline.plans.models import outcomes
from touchline.plans.models.connections import find_team_components, team_components
from touchline.plans.models.elo import elo_ratings
from touchline.plans.models.goals import (
    MID_SEASON,
    TEST_START,
    fit_goals_model,
    season_points_forecast,
    team_goals_model,
)
from touchline.plans.models.margin_ratings import adjusted_team_ratings
from touchline.plans.models.styles import team_style_clusters
from touchline.sources.warehouse import read_table
from touchline.tables import FACT_MATCHES

TEAM_SEASON_KEY = ("competition_id", "season_id", "team_id")


def copy_with_altered_scores(source_dir, start_date, target_dir):
    """Copy the matches table, adding nine goals to every home score on or after `start_date`."""
    matches = read_table_rows(source_dir, FACT_MATCHES)
    for match in matches:
        if (
            match["match_date"]
            and match["match_date"] >= start_date
            and match["home_score_fulltime"] is not None
        ):
            match["home_score_fulltime"] += 9
    return write_tables(target_dir, {FACT_MATCHES: matches})


def test_connected_components_match_reference(spark, data_dir):
    expected = brute_force.connected_components(
        run_reference_query(data_dir, "results_by_team")
    )
    assert_same_rows(team_components(spark, data_dir), expected)


def test_long_chain_forms_single_component(spark):
    chain = [make_match_row(i, home=i, away=i + 1) for i in range(-100, 200)]
    teams = collect_rows(
        find_team_components(make_dataframe(spark, FACT_MATCHES, chain))
    )
    assert len(teams) == 301
    assert set(
        values(teams, "component_id", "component_teams", "component_matches")
    ) == {(-100, 301, 300)}


def test_elo_ratings_match_reference(spark, data_dir):
    actual = index_by_key(
        elo_ratings(spark, data_dir), "team_id", "month_start", "matches"
    )
    expected = index_by_key(
        brute_force.elo(run_reference_query(data_dir, "results_by_team")),
        "team_id",
        "month_start",
        "matches",
    )
    assert actual.keys() == expected.keys()
    assert (
        max(abs(actual[key]["rating"] - row["rating"]) for key, row in expected.items())
        < 1e-8
    )


def test_margin_ratings_match_reference(spark, data_dir):
    teams = index_by_key(adjusted_team_ratings(spark, data_dir), "team_id")
    margins_by_team = defaultdict(list)
    for row in run_reference_query(data_dir, "results_by_team"):
        margins_by_team[row["team_id"]].append(row["goals_for"] - row["goals_against"])
    team_totals = {
        team: (row["matches"], row["goal_difference"]) for team, row in teams.items()
    }
    assert team_totals == {
        team: (len(margins), sum(margins)) for team, margins in margins_by_team.items()
    }

    actual = {team: row["rating"] for team, row in teams.items()}
    expected = brute_force.margin_ratings(
        run_reference_query(data_dir, "results_by_team")
    )
    assert actual == pytest.approx(expected, rel=0, abs=1e-7)


def test_outcome_model_beats_class_prior_baseline_on_holdout_and_is_saved(
    spark, sample_dir, warehouse
):
    matches_df = read_table(spark, sample_dir, FACT_MATCHES)
    predictions = index_by_key(
        outcomes.train_and_test(matches_df, TEST_START, warehouse), "match_id"
    )

    label_by_result = {"W": "HOME_TEAM", "D": "DRAW", "L": "AWAY_TEAM"}
    home_results = [
        row
        for row in run_reference_query(sample_dir, "results_by_team")
        if row["venue"] == "HOME" and row["match_date"]
    ]
    train_labels = [
        label_by_result[row["result"]]
        for row in home_results
        if row["match_date"] < TEST_START
    ]
    test_labels = {
        row["match_id"]: label_by_result[row["result"]]
        for row in home_results
        if row["match_date"] >= TEST_START
    }
    assert {
        match_id: row["actual"] for match_id, row in predictions.items()
    } == test_labels
    log_loss = mean(
        -log(row[outcomes.OUTCOMES[row["actual"]]]) for row in predictions.values()
    )
    baseline_log_loss = mean(
        -log(train_labels.count(label) / len(train_labels))
        for label in test_labels.values()
    )
    assert log_loss < 0.99 * baseline_log_loss

    (saved_metrics,) = collect_rows(warehouse.read(outcomes.OUTCOME_SCORES))
    expected_metrics = {
        "matches": len(test_labels),
        "log_loss": log_loss,
        "baseline_log_loss": baseline_log_loss,
    }
    assert saved_metrics == pytest.approx(expected_metrics, rel=1e-4)
    test_df = outcomes.build_match_examples(matches_df).where(
        f"match_date >= DATE '{TEST_START}'"
    )
    assert_same_rows(
        outcomes.predict_outcomes(test_df, outcomes.load_outcome_model(warehouse)),
        predictions.values(),
    )


def test_outcome_probabilities_are_valid_and_have_no_same_day_leakage(
    spark, odd_dir, tmp_path
):
    match_dates = {
        row["match_id"]: row["match_date"]
        for row in read_table_rows(odd_dir, FACT_MATCHES)
        if row["match_date"]
    }
    cutoff = max(match_dates.values()) - timedelta(days=2)

    def predict_probabilities(input_dir):
        rows = collect_rows(outcomes.match_outcome_model(spark, input_dir))
        return {
            row["match_id"]: [row[column] for column in outcomes.OUTCOMES.values()]
            for row in rows
        }

    original = predict_probabilities(odd_dir)
    altered = predict_probabilities(copy_with_altered_scores(odd_dir, cutoff, tmp_path))
    assert all(
        min(probs) > 0 and sum(probs) == pytest.approx(1) for probs in original.values()
    )
    affected_dates = {
        match_dates[match_id]
        for match_id, probs in original.items()
        if altered[match_id] != pytest.approx(probs)
    }
    assert min(affected_dates) == cutoff + timedelta(days=1)


def test_goals_model_beats_venue_mean_baseline_on_holdout(spark, sample_dir):
    predictions = index_by_key(team_goals_model(spark, sample_dir), "match_id")
    team_results = [
        row
        for row in run_reference_query(sample_dir, "results_by_team")
        if row["match_date"]
    ]
    test_rows = [row for row in team_results if row["match_date"] >= TEST_START]
    venue_means = {
        venue: mean(
            row["goals_for"]
            for row in team_results
            if row["match_date"] < TEST_START and row["venue"] == venue
        )
        for venue in ("HOME", "AWAY")
    }
    assert {match_id for match_id, row in predictions.items() if row["is_played"]} == {
        row["match_id"] for row in test_rows
    }
    columns = {"HOME": "predicted_home_goals", "AWAY": "predicted_away_goals"}
    mse = mean(
        (predictions[row["match_id"]][columns[row["venue"]]] - row["goals_for"]) ** 2
        for row in test_rows
    )
    assert mse < 0.98 * mean(
        (venue_means[row["venue"]] - row["goals_for"]) ** 2 for row in test_rows
    )


def test_points_forecast_beats_points_per_game_baseline(spark, sample_dir):
    forecasts = index_by_key(
        season_points_forecast(spark, sample_dir), *TEAM_SEASON_KEY
    )
    points_splits = {}
    for row in run_reference_query(sample_dir, "season_results"):
        if row["match_date"]:
            team_key = tuple(row[column] for column in TEAM_SEASON_KEY)
            points_splits.setdefault(team_key, ([], []))[
                row["match_date"] >= MID_SEASON
            ].append(row["points"])
    points_splits = {
        team_key: splits for team_key, splits in points_splits.items() if all(splits)
    }
    assert forecasts.keys() == points_splits.keys()

    model_errors, baseline_errors = [], []
    for team_key, (points_before, points_after) in points_splits.items():
        row = forecasts[team_key]
        assert (row["played_before"], row["points_before"]) == (
            len(points_before),
            sum(points_before),
        )
        assert row["remaining"] == len(points_after)
        assert 0 <= row["forecast_points"] - sum(points_before) <= 3 * len(points_after)
        model_errors.append(
            (row["forecast_points"] - sum(points_before + points_after)) ** 2
        )
        baseline_errors.append(
            (mean(points_before) * len(points_after) - sum(points_after)) ** 2
        )
    assert mean(model_errors) < mean(baseline_errors)


@pytest.mark.parametrize(
    ("job", "cutoff"),
    [(team_goals_model, TEST_START), (season_points_forecast, MID_SEASON)],
)
def test_future_scores_do_not_leak_into_forecast(spark, odd_dir, tmp_path, job, cutoff):
    forecast = collect_rows(job(spark, odd_dir))
    assert forecast
    assert_same_rows(
        job(spark, copy_with_altered_scores(odd_dir, cutoff, tmp_path)), forecast
    )


@pytest.mark.parametrize("job", [team_goals_model, outcomes.match_outcome_model])
def test_predictions_are_valid_without_match_history(spark, tmp_path, job):
    (row,) = collect_rows(
        job(spark, write_tables(tmp_path, {FACT_MATCHES: [make_match_row(1)]}))
    )
    assert None not in row.values()
    assert all(
        value > 0 and isfinite(value)
        for value in row.values()
        if isinstance(value, float)
    )


def test_goal_counts_are_not_capped_at_ten(spark, warehouse):
    def compute_attack_and_margin(goals):
        train_rows = [
            make_match_row(1, score=(goals, 0), kickoff="2023-01-01"),
            make_match_row(2, 3, 4, kickoff="2023-02-01"),
        ]
        matches_df = make_dataframe(
            spark, FACT_MATCHES, [*train_rows, make_match_row(3)]
        )
        attack = index_by_key(
            fit_goals_model(matches_df, TEST_START, warehouse).strengths, "team_id"
        )[1]["attack"]
        return (
            attack,
            index_by_key(outcomes.build_match_examples(matches_df), "match_id")[3][
                "features"
            ][0],
        )

    (attack_10, margin_10), (attack_12, margin_12) = compute_attack_and_margin(
        10
    ), compute_attack_and_margin(12)
    assert attack_12 > attack_10
    assert (margin_10, margin_12) == pytest.approx((2 * 10 / 11, 2 * 12 / 11))


def test_strengths_match_reference_fixed_point_iteration(spark, data_dir, warehouse):
    model = fit_goals_model(
        read_table(spark, data_dir, FACT_MATCHES), TEST_START, warehouse
    )
    train_rows = [
        row
        for row in run_reference_query(data_dir, "results_by_team")
        if (row["match_date"] or TEST_START) < TEST_START
    ]
    for column, expected in zip(
        ("attack", "defence"), brute_force.goal_strengths(train_rows)
    ):
        assert dict(values(model.strengths, "team_id", column)) == pytest.approx(
            expected, rel=5e-4
        )


def test_goals_model_raises_if_fit_does_not_converge(
    spark, odd_dir, warehouse, monkeypatch
):
    monkeypatch.setattr("touchline.plans.models.goals._MAX_SWEEPS", 1)
    with pytest.raises(ArithmeticError):
        fit_goals_model(read_table(spark, odd_dir, FACT_MATCHES), TEST_START, warehouse)


def test_style_clusters_are_compact_and_converged(spark, sample_dir):
    teams = index_by_key(team_style_clusters(spark, sample_dir), *TEAM_SEASON_KEY)
    standings = index_by_key(
        [
            row
            for row in run_reference_query(sample_dir, "derive_standings")
            if row["played"] >= 5
        ],
        *TEAM_SEASON_KEY,
    )
    assert teams.keys() == standings.keys()
    stat_columns = ("goals_for", "goals_against", "draw")
    features = np.array(
        [
            [
                standings[team][column] / standings[team]["played"]
                for column in stat_columns
            ]
            for team in teams
        ]
    )
    assert np.allclose(
        [[row["scored"], row["conceded"], row["draw_share"]] for row in teams.values()],
        features,
    )

    scaled = features / features.std(axis=0)
    labels = np.array([row["cluster"] for row in teams.values()])
    assert set(labels) == set(range(5))
    centroids = np.array([scaled[labels == label].mean(axis=0) for label in range(5)])
    distances = ((scaled[:, None] - centroids) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) == labels).mean() >= 0.95
    assert ((scaled - centroids[labels]) ** 2).sum() <= 0.55 * (
        (scaled - scaled.mean(axis=0)) ** 2
    ).sum()
