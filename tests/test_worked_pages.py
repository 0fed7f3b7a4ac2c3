"""Test dashboard pages, upserts and historical reports on small inputs against hand-computed results.

The league (competition 9, season 5) has four played matches:

    matchday 1    1 - 2  2:0      3 - 1  1:1
    matchday 2    2 - 3  3:1
    matchday 6    2 - 1  0:1
"""

from datetime import date

import pytest

from tests.support import (
    make_dataframe,
    match_entry,
    make_match_response,
    make_response,
    make_match_row,
    utc,
    values,
)
from touchline.feeds import MATCHES, RAW_LOOKUPS, STANDINGS, TEAMS
from touchline.plans.analysis.schedules import (
    compute_common_opponent_records,
    compute_workload,
)
from touchline.plans.analysis.tables_over_time import standings_before_match
from touchline.plans.analysis.team_trends import team_streaks
from touchline.plans.dashboard.fixtures import wide_matches
from touchline.plans.dashboard.scoring import (
    goals_by_matchday,
    running_totals,
    scoring_by_league,
)
from touchline.plans.dashboard.standings import best_scorers, league_tables, live_tables
from touchline.plans.dashboard.teams import (
    latest_results,
    pair_records,
    parse_form,
    venue_records,
)
from touchline.plans.maintenance.group_labels import (
    GROUPED_STANDINGS,
    load_group_snapshots,
)
from touchline.plans.maintenance.snapshot_upkeep import build_validity_periods
from touchline.plans.maintenance.upserts import (
    merge_matches,
    merge_team_details,
    reload_seasons,
)
from touchline.plans.quality.drift import detect_drift
from touchline.plans.quality.snapshot_checks import find_standings_mismatches
from touchline.tables import (
    DIM_DATES,
    DIM_SCORERS,
    DIM_TEAMS,
    FACT_MATCHES,
    STANDINGS_SNAPSHOT,
)

PLAYED_MATCHES = [
    make_match_row(1, 1, 2, (2, 0), "2025-01-01 15:00", matchday=1),
    make_match_row(2, 3, 1, (1, 1), "2025-01-01 15:00", matchday=1, winner="HOME_TEAM"),
    make_match_row(3, 2, 3, (3, 1), "2025-01-15 15:00", matchday=2),
    make_match_row(4, 2, 1, (0, 1), "2025-01-16 15:00", matchday=6),
]
UNPLAYED_MATCHES = [
    make_match_row(5, 1, 3, status="SCHEDULED"),
    make_match_row(6, status="finished"),
    make_match_row(7, score=(None, 1)),
    make_match_row(8, home=2),
    make_match_row(9, away=None),
]


@pytest.fixture
def matches(spark):
    return make_dataframe(spark, FACT_MATCHES, PLAYED_MATCHES + UNPLAYED_MATCHES)


def line(row_id, team_id, loaded_at, **overrides):
    defaults = {"competition_id": 9, "season_id": 5, "standing_type": "TOTAL"}
    return {
        "id": row_id,
        "team_id": team_id,
        "loaded_at": utc(loaded_at),
        **defaults,
        **overrides,
    }


def test_live_tables_use_latest_load_per_standing_type(spark):
    rows = [
        line(1, 1, "2025-01-01"),
        line(2, 2, "2025-01-02"),
        line(3, 1, "2025-01-01", standing_type="HOME"),
        line(4, 1, "2025-01-01", standing_type=None),
        line(5, 1, "2025-01-03", competition_id=None),
    ]
    assert values(
        live_tables(make_dataframe(spark, STANDINGS_SNAPSHOT, rows)), "id"
    ) == [(2,), (3,), (4,)]


def test_scorer_ties_are_broken_by_assists_then_player_id(spark):
    totals = [(7, 5, None), (6, 5, 0), (8, 5, 1), (9, None, 9)]
    rows = [
        line(i, 1, "2025-01-02", player_id=p, goals=g, assists=a)
        for i, (p, g, a) in enumerate(totals)
    ]
    scorers_df = make_dataframe(
        spark, DIM_SCORERS, [*rows, line(9, 1, "2025-01-01", player_id=1, goals=50)]
    )
    assert values(best_scorers(scorers_df, count=3), "place", "player_id") == [
        (1, 8),
        (2, 6),
        (3, 7),
    ]


def test_home_and_away_records(matches):
    records = values(
        venue_records(matches),
        "team_id",
        "home_played",
        "home_points",
        "away_points",
        "home_advantage",
    )
    assert records == [(1, 1, 3, 4, 1.0), (2, 2, 3, 0, 1.5), (3, 1, 1, 0, 1.0)]


def test_head_to_head_counts_shootout_as_draw(matches):
    pairs = values(
        pair_records(matches),
        "team_a_id",
        "team_b_id",
        "a_wins",
        "draws",
        "b_wins",
        "a_goals",
        "b_goals",
    )
    assert pairs == [
        (1, 2, 2, 0, 0, 3, 0),
        (1, 3, 0, 1, 0, 1, 1),
        (2, 3, 1, 0, 0, 3, 1),
    ]


def test_latest_results_break_kickoff_ties_by_highest_match_id(matches):
    forms = values(latest_results(matches, count=2), "team_id", "form", "points")
    assert forms == [(1, "W,D", 4), (2, "L,W", 3), (3, "L,D", 1)]


def test_parse_form(spark):
    rows = [
        line(row_id, 1, "2025-01-01", form=form)
        for row_id, form in enumerate(["w, D ,L,W", "WD,,?", ""])
    ]
    parsed_df = parse_form(make_dataframe(spark, STANDINGS_SNAPSHOT, rows))
    assert values(parsed_df, "id", "wins", "unreadable", "form_points") == [
        (0, 2, 0, 7),
        (1, 0, 3, 0),
    ]


def test_moving_average_uses_five_matchday_range_window(matches):
    trend = values(
        goals_by_matchday(matches),
        "matchday",
        "goals",
        "moving_average",
        "season_average",
    )
    assert trend == [(1, 4, 2.0, 2.0), (2, 4, 8 / 3, 8 / 3), (6, 1, 2.5, 2.25)]


def test_running_totals(matches):
    team_df = running_totals(matches).where("team_id = 1")
    totals = values(team_df, "game_no", "match_id", "total_goals_for", "total_points")
    assert totals == [(1, 1, 2, 3), (2, 2, 3, 4), (3, 4, 4, 7)]


def test_standings_are_ordered_by_points_goal_difference_goals_and_id(spark):
    scores = [(1, 5, 1, 0), (2, 6, 2, 1), (3, 7, 2, 0), (4, 8, 1, 0)]
    rows = [make_match_row(home, home, away, score) for home, away, *score in scores]
    standings_df = league_tables(
        make_dataframe(
            spark, FACT_MATCHES, [*rows, make_match_row(9, 5, 1, season_id=None)]
        )
    )
    assert [team for _, team in values(standings_df, "position", "team_id")] == [
        3,
        2,
        1,
        4,
        6,
        5,
        8,
        7,
    ]


def test_rollup_distinguishes_subtotal_from_null_season(spark):
    summary_df = scoring_by_league(
        make_dataframe(
            spark,
            FACT_MATCHES,
            [*PLAYED_MATCHES, make_match_row(9, 4, 1, season_id=None)],
        )
    )
    assert values(
        summary_df, "level", "season_id", "matches", "teams", "goals", "home_win_share"
    ) == [
        ("all", None, 5, 4, 10, 0.6),
        ("competition", None, 5, 4, 10, 0.6),
        ("season", 5, 4, 3, 9, 0.5),
        ("season", None, 1, 2, 1, 1.0),
    ]


def test_wide_matches_keep_matches_with_missing_dimension_rows(spark):
    teams_df = make_dataframe(spark, DIM_TEAMS, [{"team_id": 1, "team_name": "Ash"}])
    dates_df = make_dataframe(
        spark, DIM_DATES, [{"date_id": 20250101, "full_date": date(2025, 1, 1)}]
    )
    wide_df = wide_matches(
        make_dataframe(spark, FACT_MATCHES, PLAYED_MATCHES[1:]), teams_df, dates_df
    )
    assert values(wide_df, "match_id", "away_name", "date_id") == [
        (2, "Ash", 20250101),
        (3, None, None),
        (4, "Ash", None),
    ]


def test_workload_looks_back_exactly_fourteen_days(matches):
    workload_df = compute_workload(matches).where("team_id < 3")
    assert values(
        workload_df, "team_id", "match_id", "rest_days", "matches_last_14_days"
    ) == [
        (1, 1, None, 0),
        (1, 2, 0, 0),
        (1, 4, 15, 0),
        (2, 1, None, 0),
        (2, 3, 14, 1),
        (2, 4, 1, 1),
    ]


def test_common_opponents(matches):
    records_df = compute_common_opponent_records(matches)
    assert values(
        records_df, "match_id", "common_opponents", "home_points", "away_points"
    ) == [(5, 1, 6, 0)]


def test_streaks(spark, warehouse, matches):
    warehouse.append(FACT_MATCHES, matches)
    streaks_df = team_streaks(spark, warehouse.root)
    assert values(streaks_df, "team_id", "longest_wins", "longest_unbeaten") == [
        (1, 1, 3),
        (2, 1, 1),
        (3, 0, 1),
    ]


def test_standings_before_match_exclude_snapshot_loaded_at_kickoff(spark, warehouse):
    warehouse.append(
        FACT_MATCHES, make_dataframe(spark, FACT_MATCHES, PLAYED_MATCHES[:1])
    )
    rows = [
        line(1, 1, "2025-01-01 14:59:59", position=4),
        line(2, 1, "2025-01-01 14:59:59", position=3),
        line(3, 1, "2025-01-01 15:00", position=2),
        line(4, 2, "2025-01-01 10:00", position=1, standing_type="HOME"),
    ]
    warehouse.append(
        STANDINGS_SNAPSHOT, make_dataframe(spark, STANDINGS_SNAPSHOT, rows)
    )
    assert values(
        standings_before_match(spark, warehouse.root), "home_position", "away_position"
    ) == [(3, None)]


def test_reverted_value_starts_new_validity_period(spark):
    rows = [
        line(day, 1, f"2025-01-0{day}", points=points)
        for day, points in enumerate([3, 3, None, 3], start=1)
    ]
    periods_df = build_validity_periods(make_dataframe(spark, STANDINGS_SNAPSHOT, rows))
    assert values(periods_df, "first_id", "row_count", "valid_to") == [
        (1, 2, utc("2025-01-03")),
        (3, 1, utc("2025-01-04")),
        (4, 1, None),
    ]


def test_standings_are_reconciled_with_matches_before_load_time(spark, matches):
    reported = [(1, 2, 2, 4), (2, 1, -2, -1)]
    rows = [
        line(t, t, "2025-01-10", played_games=n, goal_difference=d, points=p)
        for t, n, d, p in reported
    ]
    assert values(
        find_standings_mismatches(
            make_dataframe(spark, STANDINGS_SNAPSHOT, rows), matches
        ),
        "team_id",
    ) == [(2,), (3,)]


def test_upsert_updates_only_from_runs_newer_than_stored_row(spark, warehouse):
    warehouse.append(
        FACT_MATCHES,
        make_dataframe(spark, FACT_MATCHES, [make_match_row(1), make_match_row(2)]),
    )
    responses = [
        make_match_response(match_entry(1, score=(5, 0)), run_at="2025-02-25"),
        make_match_response(match_entry(2, score=(6, 0)), match_entry(3), code="A"),
        make_match_response(
            match_entry(2, score=(7, 0)), match_entry(2, score=(8, 0)), code="B"
        ),
        make_match_response(match_entry(2, score=(9, 0)), match_entry(None), code="C"),
    ]
    merge_matches(make_dataframe(spark, MATCHES.raw, responses), warehouse)
    assert values(warehouse.read(FACT_MATCHES), "match_id", "home_score_fulltime") == [
        (1, 1),
        (2, 7),
        (3, 1),
    ]


def test_team_details_overwrite_full_row_matched_by_body_id(spark, warehouse):
    existing = [
        {
            "team_id": n,
            "team_name": "Old",
            "founded": 1900,
            "loaded_at": utc("2025-01-01"),
        }
        for n in (1, 2)
    ]
    warehouse.append(DIM_TEAMS, make_dataframe(spark, DIM_TEAMS, existing))
    merge_team_details(
        make_dataframe(
            spark,
            RAW_LOOKUPS,
            [make_response({"id": 2, "name": "New"}, endpoint="teams/1")],
        ),
        warehouse,
    )
    assert values(warehouse.read(DIM_TEAMS), "team_id", "team_name", "founded") == [
        (1, "Old", 1900),
        (2, "New", None),
    ]


def test_backfill_deletes_matches_missing_from_reloaded_season(spark, warehouse):
    existing = [
        make_match_row(match_id, season_id=season)
        for match_id, season in enumerate([5, 5, 6, 6, None], start=1)
    ]
    warehouse.append(FACT_MATCHES, make_dataframe(spark, FACT_MATCHES, existing))
    responses = [
        make_match_response(match_entry(1), match_entry(3), season=2022),
        make_match_response(match_entry(9), code="B"),
    ]
    reload_seasons(make_dataframe(spark, MATCHES.raw, responses), warehouse)
    assert values(warehouse.read(FACT_MATCHES), "match_id", "season_id") == [
        (1, 5),
        (3, 5),
        (4, 6),
        (5, None),
    ]


def test_keeps_first_snapshot_per_group_and_day(spark, warehouse):
    def make_standings(team_id, run_at, *labels):
        tables = [
            {"group": label, "table": [{"team": {"id": team_id}}]} for label in labels
        ]
        return make_response(
            {"competition": {"id": 9}, "standings": tables}, run_at=run_at
        )

    responses = [
        make_standings(1, "2025-03-01 06:00", "A", None),
        make_standings(2, "2025-03-01 07:00", "A", "B", 7),
    ]
    for _ in range(2):
        load_group_snapshots(make_dataframe(spark, STANDINGS.raw, responses), warehouse)
        stored_df = warehouse.read(GROUPED_STANDINGS.table)
        assert values(stored_df, "team_id", "group_label") == [
            (1, "A"),
            (1, None),
            (2, "B"),
        ]


def test_drift_distinguishes_null_from_empty_and_ignores_older_entries(spark):
    empty_strings = dict.fromkeys(DIM_TEAMS.length_limits, "")
    existing = [
        {
            **empty_strings,
            "team_id": 1,
            "tla": None,
            "founded": 1900,
            "loaded_at": utc("2025-01-01"),
        },
        {"team_id": 2, "loaded_at": utc("2025-03-01 06:00")},
    ]
    response = make_response(
        {"teams": [{"id": team_id, "name": ""} for team_id in (1, 2, 3)]}
    )
    findings_df = detect_drift(
        make_dataframe(spark, DIM_TEAMS, existing),
        make_dataframe(spark, TEAMS.raw, [response]),
        TEAMS,
    )
    assert values(
        findings_df, "key_id", "column_name", "finding", "stored_value", "feed_value"
    ) == [
        (1, "founded", "differs", "1900", None),
        (1, "tla", "differs", None, ""),
        (3, None, "missing", None, None),
    ]
