"""Test reports on small inputs against hand-computed results."""

import pytest

from tests.support import (
    make_dataframe,
    pull,
    make_raw_tables,
    collect_rows,
    make_match_row,
    utc,
    values,
    write_tables,
)
from touchline.feeds import SCORERS
from touchline.plans.analysis.schedules import compute_title_status
from touchline.plans.analysis.scorers import compute_career_totals, detect_team_changes
from touchline.plans.analysis.seasons import (
    build_season_catalog,
    compute_season_balance,
)
from touchline.plans.analysis.tables_over_time import build_matchday_standings
from touchline.plans.quality.feed_checks import feed_freshness
from touchline.plans.quality.snapshot_checks import find_scorer_violations
from touchline.tables import DIM_SCORERS, FACT_MATCHES, STANDINGS_SNAPSHOT


def make_scheduled_match(match_id, home, away):
    return make_match_row(match_id, home, away, score=(None, None), status="SCHEDULED")


def make_scorer_snapshots(spark, *rows):
    """Build a single-season dim_scorers DataFrame from (day of March, player, team, goals) tuples."""
    records = [
        {
            "id": row_id,
            "competition_id": 9,
            "season_id": 5,
            "loaded_at": utc(f"2025-03-{day:02d}"),
        }
        | {"player_id": player, "team_id": team, "goals": goals}
        for row_id, (day, player, team, goals) in enumerate(rows)
    ]
    return make_dataframe(spark, DIM_SCORERS, records)


def test_title_is_undecided_while_rival_can_tie_on_points(spark):
    def get_states(matches):
        return dict(
            values(
                compute_title_status(make_dataframe(spark, FACT_MATCHES, matches)),
                "team_id",
                "state",
            )
        )

    two_wins = [make_match_row(1, home=1, away=2), make_match_row(2, home=1, away=3)]
    assert get_states(
        [*two_wins, make_scheduled_match(3, 2, 3), make_scheduled_match(4, 2, 1)]
    ) == {1: "contender", 2: "contender", 3: "out"}
    assert get_states([*two_wins, make_scheduled_match(3, 2, 3)]) == {
        1: "champion",
        2: "out",
        3: "out",
    }
    assert get_states(two_wins) == {}


@pytest.mark.parametrize("status", ["IN_PLAY", "PAUSED", "SUSPENDED"])
def test_title_status_counts_in_progress_match_as_remaining(spark, status):
    in_progress = make_match_row(4, home=2, away=1, score=(0, 0), status=status)
    matches_df = make_dataframe(
        spark,
        FACT_MATCHES,
        [
            make_match_row(1),
            make_match_row(2, away=3),
            make_scheduled_match(3, 2, 3),
            in_progress,
        ],
    )
    assert values(
        compute_title_status(matches_df), "team_id", "remaining", "state"
    ) == [
        (1, 1, "contender"),
        (2, 2, "contender"),
        (3, 1, "out"),
    ]


def test_season_catalog_excludes_placeholder_ids(spark):
    ids = [(9, 5), (0, 5), (9, 0), (None, 5)]
    matches = [
        make_match_row(i, competition_id=league, season_id=season)
        for i, (league, season) in enumerate(ids)
    ]
    standings_df = make_dataframe(
        spark, STANDINGS_SNAPSHOT, [{"id": 1, "competition_id": 0, "season_id": 0}]
    )
    seasons_df = build_season_catalog(
        make_dataframe(spark, FACT_MATCHES, matches), standings_df
    )
    assert values(seasons_df, "competition_id", "season_id") == [(9, 5)]


def test_scorer_checks_use_last_non_null_total_and_include_null_seasons(spark):
    totals = [
        {"assists": 7, "penalties": 3},
        {},
        {"assists": 1},
        {"penalties": 0},
        {"assists": 1, "penalties": 0},
    ]
    null_seasons = [{"season_id": None}, {"season_id": None, "goals": -1}]
    defaults = {"competition_id": 9, "season_id": 5, "player_id": 1, "goals": 9}
    rows = [
        {"id": i, "loaded_at": utc(f"2025-03-1{i}"), **defaults, **overrides}
        for i, overrides in enumerate(totals + null_seasons)
    ]
    violations = values(
        find_scorer_violations(make_dataframe(spark, DIM_SCORERS, rows)), "id", "rule"
    )
    assert violations == [(2, "total_fell"), (3, "total_fell"), (6, "negative_total")]


@pytest.mark.parametrize(("score", "imbalance"), [((1, 0), 2.0), ((1, 1), 0.0)])
def test_season_balance_with_four_identical_results(spark, score, imbalance):
    matches_df = make_dataframe(
        spark,
        FACT_MATCHES,
        [make_match_row(match_id, score=score) for match_id in range(4)],
    )
    assert values(compute_season_balance(matches_df), "chance_spread", "imbalance") == [
        (0.25, imbalance)
    ]


def test_standings_include_team_before_first_and_after_last_match(spark):
    matches = [
        make_match_row(1, home=1, away=2, matchday=1),
        make_match_row(2, home=3, away=2, score=(2, 0), matchday=4),
    ]
    standings_df = build_matchday_standings(
        make_dataframe(spark, FACT_MATCHES, matches)
    )
    assert values(
        standings_df, "matchday", "position", "team_id", "played", "points"
    ) == [
        (1, 1, 1, 1, 3),
        (1, 2, 3, 0, 0),
        (1, 3, 2, 1, 0),
        (4, 1, 3, 1, 3),
        (4, 2, 1, 1, 3),
        (4, 3, 2, 2, 0),
    ]


def test_null_team_is_not_a_team_change(spark):
    changes_df = detect_team_changes(
        make_scorer_snapshots(
            spark, (1, 1, 10, 3), (2, 1, None, 3), (3, 1, 10, 4), (9, 1, 20, 5)
        )
    )
    assert values(changes_df, "old_team_id", "new_team_id", "goals_before_move") == [
        (10, 20, 4)
    ]


def test_duplicate_scorer_in_one_load_is_not_flagged_as_decreased_total(spark):
    scorers_df = make_scorer_snapshots(
        spark, (1, 1, 10, 5), (1, 1, 20, 4), (2, 1, 10, 3), (3, 1, 10, 3)
    )
    assert values(find_scorer_violations(scorers_df), "id", "rule") == [
        (1, "listed_twice"),
        (2, "total_fell"),
    ]


def test_career_totals_use_latest_record_and_share_rank_on_ties(spark):
    scorers_df = make_scorer_snapshots(
        spark, (1, 1, 10, 6), (2, 1, 10, 7), (2, 2, 10, 7), (2, 3, 10, None)
    )
    assert values(
        compute_career_totals(scorers_df), "player_id", "goals", "all_time_rank"
    ) == [(1, 7, 1), (2, 7, 1), (3, 0, 3)]


def test_freshness_is_measured_from_last_valid_pull(spark, tmp_path):
    invalid_pull = pull(1, "A", "2025-03-02 06:00")
    del invalid_pull[SCORERS]
    pulls = [
        pull(1, "A", "2025-03-01 06:00"),
        invalid_pull,
        invalid_pull,
        pull(2, "B", "2025-03-03 06:59"),
    ]
    stale, fresh = collect_rows(
        feed_freshness(spark, write_tables(tmp_path, make_raw_tables(*pulls))).sort(
            "competition_code"
        )
    )

    assert (stale["failed_since"], stale["last_run_fault"], stale["hours_behind"]) == (
        1,
        "scorers: no_response",
        48,
    )
    assert (fresh["failed_since"], fresh["last_run_fault"], fresh["hours_behind"]) == (
        0,
        None,
        0,
    )
