"""Naive reference implementations for results SQL cannot express, computed one row, pull or month at a time."""

from collections import Counter, defaultdict
from itertools import groupby

import numpy as np

from tests.support import run_reference_query, read_table_rows, write_tables
from touchline.feeds import FEEDS, MATCHES, REDELIVERIES
from touchline.tables import DIM_DATES, SNAPSHOT_TABLES, STAR_SCHEMA


def entries_by_response(data_dir):
    """Group mapped rows by feed, run and competition code, preserving their order in the response."""
    entries = defaultdict(list)
    for feed in FEEDS:
        rows = run_reference_query(data_dir, f"flatten_{feed.name}")
        for row in sorted(
            rows, key=lambda row: (row.get("table_no", 1), row["entry_no"])
        ):
            mapped = {name: row.get(name) for name in feed.table.columns}
            entries[feed, row["loaded_at"], row["competition_code"]].append(mapped)
    return entries


def is_valid(rows, feed):
    return bool(rows) and None not in [row[feed.checked_id] for row in rows]


def load_pull_by_pull(data_dir, stop_run, competitions=None, start_empty=False):
    """Load pulls sequentially and return the report and resulting tables. New snapshot rows have no ID."""
    tables = {
        table: [] if start_empty else read_table_rows(data_dir, table)
        for table in STAR_SCHEMA
    }
    entries = entries_by_response(data_dir)
    codes_by_run = defaultdict(set)
    for feed in FEEDS:
        for row in read_table_rows(data_dir, feed.raw):
            codes_by_run[row["run_at"]].add(row["competition_code"])

    report = []
    for run_at, codes in sorted(codes_by_run.items()):
        report_rows, run_ok = [], True
        for code in (
            sorted(codes)
            if competitions is None
            else [code for code in competitions if code in codes]
        ):
            rows = {feed: entries[feed, run_at, code] for feed in FEEDS}
            all_valid = all(is_valid(rows[feed], feed) for feed in FEEDS)
            outcome = (
                "skipped"
                if stop_run and not run_ok
                else "loaded" if all_valid else "failed"
            )
            run_ok = run_ok and all_valid
            insert_counts = {
                f"{feed.name}_added": (
                    _insert_rows(tables, feed.table, rows[feed])
                    if outcome == "loaded"
                    else 0
                )
                for feed in FEEDS
            }
            report_rows.append(
                {
                    "run_at": run_at,
                    "competition_code": code,
                    "outcome": outcome,
                    **insert_counts,
                }
            )
        for report_row in report_rows:
            should_load_dates = report_row["outcome"] == "loaded" and (
                run_ok or not stop_run
            )
            dates = (
                _build_date_rows(
                    entries[MATCHES, run_at, report_row["competition_code"]]
                )
                if should_load_dates
                else []
            )
            report.append(
                {
                    **report_row,
                    "run_ok": run_ok,
                    "dates_added": _insert_rows(tables, DIM_DATES, dates),
                }
            )
    return report, tables


def _group_by_pull(data_dir):
    entries = entries_by_response(data_dir)
    pulls = {
        (row["run_at"], row["competition_code"])
        for feed in FEEDS
        for row in read_table_rows(data_dir, feed.raw)
    }
    return {
        pull: {feed: entries[feed, *pull] for feed in FEEDS} for pull in sorted(pulls)
    }


def load_with_length_limits(data_dir):
    """Load pulls, rejecting rows that exceed column length limits, and return the report and resulting tables."""
    report = []
    tables = {table: read_table_rows(data_dir, table) for table in STAR_SCHEMA}

    def filter_by_length(table, rows):
        return [
            row
            for row in rows
            if all(
                len(row[name] or "") <= limit
                for name, limit in table.length_limits.items()
            )
        ]

    for (run_at, code), entries in _group_by_pull(data_dir).items():
        if all(is_valid(rows, feed) for feed, rows in entries.items()):
            dates = {
                row["date_id"]: row
                for row in reversed(
                    _build_date_rows(filter_by_length(MATCHES.table, entries[MATCHES]))
                )
            }
            rows_by_table = {feed.table: rows for feed, rows in entries.items()} | {
                DIM_DATES: list(dates.values())
            }
            for table, rows in rows_by_table.items():
                valid_rows = filter_by_length(table, rows)
                added = _insert_rows(tables, table, valid_rows) if valid_rows else 0
                counts = {
                    "offered": len(rows),
                    "rejected": len(rows) - len(valid_rows),
                    "skipped": len(valid_rows) - added,
                }
                report.append(
                    dict(
                        counts,
                        run_at=run_at,
                        competition_code=code,
                        table_name=table.name,
                        added=added,
                    )
                )
    return report, tables


def replay_pull_by_pull(data_dir, scratch_dir):
    """Load valid pulls, replay quarantined ones, and return the replay report and resulting tables."""
    deliveries = sorted(
        read_table_rows(data_dir, REDELIVERIES), key=lambda row: row["delivered_at"]
    )
    # Give each delivery a unique competition code so it can be flattened like any other response.
    indexed_deliveries = [
        row | {"competition_code": str(index)} for index, row in enumerate(deliveries)
    ]
    raw_tables = {
        feed.raw: [row for row in indexed_deliveries if row["dataset"] == feed.name]
        for feed in FEEDS
    }
    corrections = {}
    flattened = entries_by_response(write_tables(scratch_dir, raw_tables))
    for (feed, run_at, index), rows in sorted(
        flattened.items(), key=lambda item: int(item[0][2])
    ):
        if is_valid(rows, feed):
            delivery = deliveries[int(index)]
            corrections.setdefault(
                (feed, run_at, delivery["competition_code"]),
                (delivery["delivered_at"], rows),
            )

    def load(entries):
        insert_counts = {
            f"{feed.name}_added": (
                _insert_rows(tables, feed.table, entries[feed]) if entries else 0
            )
            for feed in FEEDS
        }
        return insert_counts | {
            "dates_added": (
                _insert_rows(tables, DIM_DATES, _build_date_rows(entries[MATCHES]))
                if entries
                else 0
            )
        }

    report = {}
    released = []
    tables = {table: read_table_rows(data_dir, table) for table in STAR_SCHEMA}
    for pull, entries in _group_by_pull(data_dir).items():
        invalid_feeds = [feed for feed in FEEDS if not is_valid(entries[feed], feed)]
        if not invalid_feeds:
            load(entries)
            continue
        pull_corrections = {
            feed: corrections[feed, *pull]
            for feed in invalid_feeds
            if (feed, *pull) in corrections
        }
        released_at = (
            max(ts for ts, _ in pull_corrections.values())
            if len(pull_corrections) == len(invalid_feeds)
            else None
        )
        counts = {
            "faults": len(invalid_feeds),
            "corrected": len(pull_corrections),
            **load(None),
        }
        report[pull] = {
            "run_at": pull[0],
            "competition_code": pull[1],
            "released_at": released_at,
            **counts,
        }
        if released_at:
            released.append(
                (
                    released_at,
                    pull,
                    entries
                    | {feed: rows for feed, (_, rows) in pull_corrections.items()},
                )
            )
    for _, pull, entries in sorted(released):
        report[pull] |= load(entries)
    return list(report.values()), tables


def _build_date_rows(matches):
    return [
        {
            "date_id": int(f"{match['match_date']:%Y%m%d}"),
            "full_date": match["match_date"],
        }
        | {
            name: match[name]
            for name in ("day", "month", "year", "day_of_week", "matchday")
        }
        for match in matches
        if match["match_date"]
    ]


def _insert_rows(tables, table, rows):
    target_rows, initial_count = tables[table], len(tables[table])
    if table in SNAPSHOT_TABLES:
        competition_id = rows[0]["competition_id"]
        load_date = rows[0]["loaded_at"].date()
        snapshot_exists = any(
            row["competition_id"] == competition_id
            and row["loaded_at"].date() == load_date
            for row in target_rows
        )
        if competition_id is None or not snapshot_exists:
            target_rows += rows
    else:
        (key,) = table.key
        existing_keys = {row[key] for row in target_rows}
        for row in rows:
            if row[key] not in existing_keys:
                existing_keys.add(row[key])
                target_rows.append(row)
    return len(target_rows) - initial_count


def connected_components(results):
    neighbours = defaultdict(set)
    match_counts = Counter(row["team_id"] for row in results)
    for row in results:
        neighbours[row["team_id"]].add(row["opponent_id"])
    rows, unvisited = [], set(neighbours)
    while unvisited:
        members, frontier = set(), {min(unvisited)}
        while frontier:
            members |= frontier
            frontier = {
                neighbour for team in frontier for neighbour in neighbours[team]
            } - members
        unvisited -= members
        summary = {
            "component_id": min(members),
            "component_teams": len(members),
            "component_matches": sum(match_counts[team] for team in members) // 2,
        }
        rows += [{"team_id": team, **summary} for team in members]
    return rows


def elo(results):
    ratings, rows = defaultdict(lambda: 1500.0), []
    dated_results = sorted(
        (row for row in results if row["match_date"]), key=lambda row: row["match_date"]
    )
    for month, month_results in groupby(
        dated_results, key=lambda row: row["match_date"].replace(day=1)
    ):
        residuals_by_team = defaultdict(list)
        for result in month_results:
            expected = 1 / (
                1
                + 10
                ** ((ratings[result["opponent_id"]] - ratings[result["team_id"]]) / 400)
            )
            residuals_by_team[result["team_id"]].append(
                {"W": 1, "D": 0.5, "L": 0}[result["result"]] - expected
            )
        for team, residuals in residuals_by_team.items():
            ratings[team] += 20 * sum(residuals)
            rows.append(
                {
                    "team_id": team,
                    "month_start": month,
                    "matches": len(residuals),
                    "rating": ratings[team],
                }
            )
    return rows


def margin_ratings(results):
    team_index = {
        team: i for i, team in enumerate(sorted({row["team_id"] for row in results}))
    }
    coefficients = 10.0 * np.eye(len(team_index))
    rhs = np.full(len(team_index), 1000.0)
    for row in results:
        team, opponent = team_index[row["team_id"]], team_index[row["opponent_id"]]
        coefficients[team, team] += 1
        coefficients[team, opponent] -= 1
        rhs[team] += row["goals_for"] - row["goals_against"]
    return dict(zip(team_index, np.linalg.solve(coefficients, rhs)))


def goal_strengths(results):
    """Return attack and defence strengths by team, running plain fixed-point iteration well past convergence."""
    teams = sorted({row["team_id"] for row in results})
    team, opponent = (
        np.searchsorted(teams, [row[column] for row in results])
        for column in ("team_id", "opponent_id")
    )
    goals, is_away = np.array(
        [(row["goals_for"], row["venue"] == "AWAY") for row in results]
    ).T
    baseline_goals = ((np.bincount(is_away, goals) + 1) / (np.bincount(is_away) + 1))[
        is_away
    ]
    defence = np.ones(len(teams))
    for _ in range(2000):
        attack = (np.bincount(team, goals) + 15) / (
            np.bincount(team, baseline_goals * defence[opponent]) + 15
        )
        defence = (np.bincount(opponent, goals) + 15) / (
            np.bincount(opponent, baseline_goals * attack[team]) + 15
        )
    return dict(zip(teams, attack)), dict(zip(teams, defence))
