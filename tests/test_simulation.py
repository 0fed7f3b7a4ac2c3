from collections import defaultdict
from itertools import product
from math import prod

import pytest

from tests.support import (
    assert_same_rows,
    index_by_key,
    run_reference_query,
    make_dataframe,
    collect_rows,
    make_match_row,
    values,
)
from touchline.operators.results import TEAM_SEASON_KEY
from touchline.plans.models.simulation import simulate_final_places, season_simulation
from touchline.sources.warehouse import read_table
from touchline.tables import FACT_MATCHES

POSITIONS_BY_COLUMN = {"p_first": {0}, "p_top_four": {0, 1, 2, 3}, "p_last": {5}}


def exact_probabilities(points, played, fixtures):
    """Compute final position probabilities by enumerating all fixture outcomes. Tied teams share positions evenly."""
    strength = {team: (points[team] + 1) / (played[team] + 1) for team in points}
    fixture_outcomes = [
        [
            (0.25, {home: 1, away: 1}),
            *(
                (
                    0.75 * strength[winner] / (strength[home] + strength[away]),
                    {winner: 3},
                )
                for winner in (home, away)
            ),
        ]
        for home, away in fixtures
    ]
    probabilities = defaultdict(float)
    for scenario in product(*fixture_outcomes):
        final_points = {
            team: points[team]
            + sum(points_awarded.get(team, 0) for _, points_awarded in scenario)
            for team in points
        }
        sorted_points = sorted(final_points.values(), reverse=True)
        for team, column in product(final_points, POSITIONS_BY_COLUMN):
            tied_positions = {
                position
                for position, total in enumerate(sorted_points)
                if total == final_points[team]
            }
            probabilities[team, column] += (
                prod(prob for prob, _ in scenario)
                * len(tied_positions & POSITIONS_BY_COLUMN[column])
                / len(tied_positions)
            )
    return probabilities


def test_simulation_approximates_exact_probabilities(spark):
    wins = [(1, 2), (1, 3), (1, 6), (2, 6), (4, 5)]
    fixtures = [(2, 3), (2, 1), (4, 2), (3, 5), (5, 4), (3, 4)]
    matches = [make_match_row(i, *pair) for i, pair in enumerate(wins)]
    matches += [
        make_match_row(-i, *pair, status="IN_PLAY")
        for i, pair in enumerate(fixtures, start=1)
    ]
    teams = index_by_key(
        simulate_final_places(make_dataframe(spark, FACT_MATCHES, matches)), "team_id"
    )

    points = {1: 9, 2: 3, 3: 0, 4: 3, 5: 0, 6: 0}
    played = {1: 3, 2: 2, 3: 1, 4: 1, 5: 1, 6: 2}
    for (team, column), prob in exact_probabilities(points, played, fixtures).items():
        assert teams[team][column] == pytest.approx(prob, abs=0.025 if prob else 0)


def test_team_totals_match_reference_and_probabilities_sum_to_position_count(
    spark, data_dir
):
    teams = collect_rows(season_simulation(spark, data_dir))
    columns = (*TEAM_SEASON_KEY, "played", "remaining", "points")
    progress = values(run_reference_query(data_dir, "season_progress"), *columns)
    unfinished_seasons = {row[:2] for row in progress if row[4]}
    assert values(teams, *columns) == [
        row for row in progress if row[:2] in unfinished_seasons
    ]
    for season in unfinished_seasons:
        season_rows = [
            row for row in teams if (row["competition_id"], row["season_id"]) == season
        ]
        assert [
            sum(row[column] for row in season_rows) for column in POSITIONS_BY_COLUMN
        ] == pytest.approx([1, min(4, len(season_rows)), 1])


def test_results_are_independent_of_teams_per_task(spark, odd_dir):
    matches_df = read_table(spark, odd_dir, FACT_MATCHES)
    assert_same_rows(
        simulate_final_places(matches_df, 300, teams_per_task=2),
        simulate_final_places(matches_df, 300),
    )
