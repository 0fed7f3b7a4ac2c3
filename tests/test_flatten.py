import json
import random
from datetime import date

import pytest
from pyspark.sql.functions import col

from tests.support import (
    index_by_key,
    make_dataframe,
    match_entry,
    make_match_response,
    make_response,
    collect_rows,
    utc,
    values,
)
from touchline.feeds import FEEDS, MATCHES, SCORERS, STANDINGS, TEAMS
from touchline.functions.dates import parse_iso_timestamp, to_utc_date
from touchline.operators.validation import validate_responses
from touchline.plans.feed.flattened import (
    build_competition_calendars,
    flatten_responses,
)


def flatten(spark, feed, body):
    return collect_rows(
        flatten_responses(
            make_dataframe(spark, feed.raw, [make_response(body)]), feed
        ).orderBy("entry_no")
    )


def get_verdicts(spark, feed, bodies):
    responses = make_dataframe(
        spark,
        feed.raw,
        [make_response(body, code=str(i)) for i, body in enumerate(bodies)],
    )
    results = index_by_key(
        validate_responses(responses, feed).select("competition_code", "verdict"),
        "competition_code",
    )
    return [results[str(i)]["verdict"] for i in range(len(bodies))]


@pytest.mark.parametrize("feed", FEEDS, ids=lambda feed: feed.name)
def test_empty_input_produces_warehouse_schema(spark, feed):
    df = flatten_responses(make_dataframe(spark, feed.raw, []), feed).drop(
        "competition_code", "table_no", "entry_no"
    )
    assert df.isEmpty()
    assert df.dtypes == feed.table.empty(spark).drop("id").dtypes


def test_missing_keys_get_defaults_and_explicit_nulls_are_preserved(spark):
    teams = [
        {
            "id": 1,
            "name": "Ash United",
            "venue": "The Grove",
            "area": {"name": "Norland"},
            "founded": 1901,
        },
        {"id": 2, "name": "Elm Town"},
        {"id": 3, "venue": None, "area": {"name": None}},
        {"id": 2**40, "area": None, "Venue": "Keys are case-sensitive"},
    ]
    rows = flatten(spark, TEAMS, {"teams": teams})
    assert [
        (
            row["team_id"],
            row["team_name"],
            row["stadium"],
            row["country"],
            row["founded"],
        )
        for row in rows
    ] == [
        (1, "Ash United", "The Grove", "Norland", 1901),
        (2, "Elm Town", "", "", None),
        (3, None, None, None, None),
        (2**40, None, "", "", None),
    ]
    assert {
        rows[1][name] for name in ("short_name", "tla", "club_colors", "website")
    } == {""}


def test_matches_include_calendar_and_competition_fields(spark):
    entry = match_entry(1, utcDate="2024-11-08T19:30:00Z")
    (match,) = flatten(
        spark,
        MATCHES,
        {"competition": {"id": 9, "name": "Grove League"}, "matches": [entry]},
    )
    assert (match["day"], match["month"], match["year"], match["day_of_week"]) == (
        8,
        11,
        2024,
        6,
    )
    assert (match["competition_id"], match["competition_name"], match["duration"]) == (
        9,
        "Grove League",
        "REGULAR",
    )
    assert (match["match_timestamp"], match["loaded_at"]) == (
        utc("2024-11-08 19:30"),
        utc("2025-03-01 06:00"),
    )


def test_referee_names_are_concatenated_in_order(spark):
    cases = [
        [{"name": "Kim Ash"}],
        [{"name": "B"}, {}, {"name": None}, {"name": "A"}],
        [],
        None,
    ]
    rows = flatten(
        spark,
        MATCHES,
        {
            "matches": [{"id": 1, "referees": referees} for referees in cases]
            + [{"id": 1}]
        },
    )
    assert [row["referees"] for row in rows] == ["Kim Ash", "B, , , A", "", "", ""]


def test_standings_index_tables_and_entries_and_default_to_zero(spark):
    tables = [
        {"table": [{"form": None}, {"form": "W,D", "points": None}]},
        {"table": None},
        {"type": "AWAY", "table": [{}]},
    ]
    rows = flatten(spark, STANDINGS, {"standings": tables})
    assert values(
        rows, "table_no", "entry_no", "standing_type", "team_id", "points", "form"
    ) == [
        (1, 1, "TOTAL", 0, 0, ""),
        (1, 2, "TOTAL", 0, None, "W,D"),
        (3, 1, "AWAY", 0, 0, ""),
    ]


def test_scorers_leave_missing_numeric_fields_null(spark):
    rows = flatten(
        spark,
        SCORERS,
        {"season": {"id": 5}, "scorers": [{"player": {"id": 1}, "goals": 7}, {}]},
    )
    assert values(
        rows, "season_id", "player_id", "player_name", "goals", "assists"
    ) == [
        (5, 1, "", 7, None),
        (5, None, "", None, None),
    ]


def test_calendar_has_one_row_per_local_date_and_matchday(spark):
    kickoffs = [
        ("2024-11-08T12:00:00Z", 1),
        ("2024-11-08T23:30:00-05:00", 1),
        ("2024-11-08", 2),
        (None, 3),
        ("TBD", 4),
    ]
    entries = [
        match_entry(1, utcDate=text, matchday=matchday) for text, matchday in kickoffs
    ]
    calendar_df = build_competition_calendars(
        make_dataframe(spark, MATCHES.raw, [make_match_response(*entries)])
    )
    assert values(calendar_df, "date_id", "matchday") == [(20241108, 1), (20241108, 2)]


def test_parses_iso_timestamps_and_returns_null_for_invalid_input(spark):
    expected = {
        "2024-02-29": utc("2024-02-29 00:00"),
        "2024-02-29T18": utc("2024-02-29 18:00"),
        "2024-02-29T18:30Z": utc("2024-02-29 18:30"),
        "2024-02-29T18:30:15.25": utc("2024-02-29 18:30:15.250"),
        "2024-02-29T18:30:15,25Z": utc("2024-02-29 18:30:15.250"),
        "2024-02-29T01:00:00+10:00": utc("2024-02-28 15:00"),
        "2024-02-29T23:00-0330": utc("2024-03-01 02:30"),
        "2024-02-29 18:30:00Z": utc("2024-02-29 18:30"),
        "2024-02-29T24:00": utc("2024-03-01 00:00"),
        "2024-02-29T24:00:00+01:00": utc("2024-02-29 23:00"),
        "2016-12-31T23:59:60Z": utc("2017-01-01 00:00"),
        **dict.fromkeys(
            ["2024-02-29T24:00:01Z", "2024-02-29T24:00:00.5Z", "2024-02-29T18:30:60Z"]
        ),
        "1969-12-31T23:59:59+00": utc("1969-12-31 23:59:59"),
        **dict.fromkeys(
            [
                "2023-02-29",
                "2024-13-01",
                "0000-01-01",
                "2024-2-9",
                "2024",
                "18:30",
                "2024-02-29T",
                "",
            ]
        ),
        **dict.fromkeys(
            [
                "2024-02-29T18:61:00Z",
                "2024-02-29T18:30:00 CET",
                "2024-02-29\n",
                "29/02/2024",
                None,
            ]
        ),
    }
    df = spark.createDataFrame([(text,) for text in expected], "text string")
    parsed = index_by_key(
        df.withColumn("at", parse_iso_timestamp(col("text"))).withColumn(
            "day", to_utc_date("at")
        ),
        "text",
    )
    assert {text: row["at"] for text, row in parsed.items()} == expected
    assert parsed["1969-12-31T23:59:59+00"]["day"] == date(1969, 12, 31)


def test_response_validation_verdicts(spark):
    valid = '{"standings": [{"table": [{}]}]}'
    # Synthetic response bodies, most of them intentionally invalid.
    expected = {
        f" \n{valid}\r\n": "ok",
        **dict.fromkeys(
            [None, "", "null", "7", f"[{valid}]", valid[:-1], valid.replace('"', "'")],
            "not_object",
        ),
        **dict.fromkeys(
            [
                f"{valid}]",
                f"{valid}]}}",
                f"{valid},{valid}",
                f'{valid},{{"_seal":1}}]}}',
            ],
            "not_object",
        ),
        '{"Standings": [{}], "other": {"standings": []}}': "missing_key",
        "{}": "missing_key",
        '{"standings": null}': "empty_list",
        '{"standings": []}': "empty_list",
        '{"standings": [{"table": []}, {}]}': "no_rows",
        '{"standings": [{"table": [{"team": null}]}]}': "ok",
        '{"standings": [{"table": [{"team": {"id": null}}]}]}': "null_id",
    }
    assert (
        dict(zip(expected, get_verdicts(spark, STANDINGS, list(expected)))) == expected
    )


@pytest.mark.parametrize(
    "feed", [MATCHES, MATCHES.only()], ids=["all keys", "ids only"]
)
def test_malformed_json_detection_matches_strict_parser(spark, feed):
    def is_json_object(text):
        try:
            return isinstance(json.loads(text), dict)
        except ValueError:
            return False

    # Fuzz a synthetic body with every truncation, every single-character deletion and random insertions.
    valid = json.dumps(
        {"note": ['a"\\b', -1.5e3, True], "matches": [match_entry(1, stage=None)]}
    )
    bodies = [valid[:end] for end in range(len(valid) + 1)]
    rng = random.Random(1)
    for pos in range(len(valid)):
        bodies.append(valid[:pos] + valid[pos + 1 :])
        bodies += [
            valid[:pos] + char + valid[pos:]
            for char in rng.sample("{}[],:\"'\\ \n/x", 5)
        ]
    results = zip(bodies, get_verdicts(spark, feed, bodies))
    assert [
        body
        for body, verdict in results
        if (verdict != "not_object") != is_json_object(body)
    ] == []
