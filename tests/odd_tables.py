"""Generate random tables from small pools of edge-case values, so ties, nulls and key collisions are frequent.

All names are synthetic, and malformed response bodies are intentional.
"""

import json
import random
from datetime import timedelta

from tests.support import utc
from touchline.feeds import (
    MATCHES,
    RAW_LOOKUPS,
    REDELIVERIES,
    SCORERS,
    STANDINGS,
    TEAMS,
)
from touchline.tables import (
    DIM_DATES,
    DIM_SCORERS,
    DIM_TEAMS,
    FACT_MATCHES,
    STANDINGS_SNAPSHOT,
)

TEAM_IDS = [1, 1, 1, 1, 0, -3, 2, 3, 4, 5, 6, 2**40]
PLAYER_IDS = [1, 1, 1, 0, *range(2, 16), 2**41]
COMPETITION_IDS = [7, 7, 7, 0, 8, 2**35]
SEASON_IDS = [50, 50, 0, 51]
CODES = ["PL", "PD", "BL1", "pl", "Å/1", ""]
NAMES = [
    "Ash",
    "ash",
    " Ash ",
    "",
    "Åsh",
    "Åsh",
    "灰",
    "x" * 20,
    "\U0001f3c6" * 11,
    "y" * 201,
]
COUNTRIES = ["Norland", "Norland", "norland", "Sudland", "Sudland ", ""]
STATUSES = [
    *["FINISHED"] * 12,
    "SCHEDULED",
    "TIMED",
    "POSTPONED",
    "IN_PLAY",
    "finished",
    "FINISHED ",
    "AWARDED",
]
GROUPS = [
    {},
    {"group": None},
    {"group": 7},
    {"group": ""},
    *[{"group": "GROUP_A"}, {"group": "GROUP_B"}] * 2,
]
FORMS = ["", "W,W,D", "w, d ,L", "WDL", ",", "W,,?", " ", "\tW"]
REFEREES = ["", "Ash", "Ash, Elm", " Ash ,Ash,, ash", "Åsh, Åsh", " , ", "\tElm"]
KICKOFF_TEXTS = [
    *(f"2025-03-{day:02d}T15:00:00Z" for day in range(1, 25)),
    "2024-02-29",
    "2025-02-29T12:00:00Z",
    "2025-03-01T00:30:00+02:00",
    "2025-03-01T23:30:00-0330",
    "2025-03-02T23:59:59.5",
    "2025-03-03T18:45Z",
    "2025-03-04T25:00:00Z",
    "2025-3-5",
    "2025",
    "19:30",
    " 2025-03-06",
    "2025-03-07\n",
    "TBD",
    "",
]
TIME_OFFSETS = [
    timedelta(0),
    timedelta(microseconds=1),
    timedelta(hours=12),
    timedelta(days=1, microseconds=-1),
]
DAYS = [
    utc("2025-02-27") + timedelta(days=days)
    for days in (-500, -420, -250, -40, -15, -14, -6, -3, -1, 0, 1, 2, 3)
]


def generate_edge_case_tables(seed):
    generator = _RandomDataGenerator(seed)
    run_times = [day + offset for day in DAYS[-3:] for offset in TIME_OFFSETS]
    return {
        TEAMS.raw: generator.responses("teams", run_times, generator.teams_body),
        MATCHES.raw: generator.responses("matches", run_times, generator.matches_body),
        STANDINGS.raw: generator.responses(
            "standings", run_times, generator.standings_body
        ),
        SCORERS.raw: generator.responses("scorers", run_times, generator.scorers_body),
        RAW_LOOKUPS: generator.lookups(run_times),
        DIM_TEAMS: [generator.team(team_id) for team_id in (1, 2, 3, 4, 5, -3, 2**40)],
        DIM_DATES: [generator.date(day.date()) for day in DAYS[1:-2]],
        FACT_MATCHES: [
            generator.match(match_id)
            for match_id in generator.sample(range(-5, 900), 600)
        ],
        STANDINGS_SNAPSHOT: generator.snapshots(generator.standing, 700),
        DIM_SCORERS: generator.snapshots(generator.scorer, 700),
        REDELIVERIES: generator.redeliveries(run_times),
    }


def _with_group(item):
    """Return the item with a valid, invalid or missing group label, chosen deterministically from its contents."""
    return item | random.Random(json.dumps(item)).choice(GROUPS)


class _RandomDataGenerator(random.Random):
    def instant(self, days=DAYS):
        return self.choice(days) + self.choice(TIME_OFFSETS)

    def row(self, **choices):
        """Sample a value for each column from its choices, occasionally substituting null."""
        return {
            name: None if self.random() < 0.06 else self.choice(options)
            for name, options in choices.items()
        }

    def object(self, **choices):
        """Sample values as in `row`, occasionally omitting keys."""
        return {
            name: value
            for name, value in self.row(**choices).items()
            if self.random() > 0.06
        }

    def identified(self, ids, **choices):
        """Generate an object whose ID is rarely null or missing, since either invalidates the entire response."""
        id_field = (
            self.choice([{}, {"id": None}])
            if self.random() < 0.008
            else {"id": self.choice(ids)}
        )
        return {**id_field, **self.object(**choices)}

    def several(self, make_item, max_count):
        return [make_item() for _ in range(self.randint(1, max_count))]

    def team(self, team_id):
        attributes = self.row(
            team_name=NAMES,
            short_name=NAMES,
            country=COUNTRIES,
            founded=[1900],
            stadium=NAMES,
        )
        return {"team_id": team_id, "loaded_at": self.instant(DAYS[-4:]), **attributes}

    def date(self, day):
        parts = {
            "day": day.day,
            "month": day.month,
            "year": day.year,
            "day_of_week": day.isoweekday() % 7 + 1,
        }
        return {
            "date_id": int(day.strftime("%Y%m%d")),
            "full_date": day,
            **parts,
            **self.row(matchday=[1]),
        }

    def match(self, match_id):
        kickoff = self.instant()
        goals = [0, 0, 1, 1, 2, 4]
        columns = self.row(
            competition_id=COMPETITION_IDS,
            season_id=SEASON_IDS,
            matchday=[-1, 1, 2, 3, 6, 7, 12],
            match_timestamp=[kickoff],
            match_date=[kickoff.date()],
            status=STATUSES,
            home_team_id=TEAM_IDS,
            away_team_id=TEAM_IDS[3:],
            home_score_fulltime=goals,
            away_score_fulltime=goals,
            home_score_halftime=goals[:4],
            away_score_halftime=goals[:4],
            winner=["HOME_TEAM", "AWAY_TEAM", "DRAW"],
            duration=["REGULAR", "PENALTY_SHOOTOUT"],
            referees=REFEREES,
        )
        return {"match_id": match_id, "loaded_at": self.instant(), **columns}

    def standing(self):
        stat_columns = (
            "played_games",
            "won",
            "draw",
            "lost",
            "goals_for",
            "goals_against",
            "goal_difference",
            "points",
        )
        columns = self.row(
            competition_id=COMPETITION_IDS,
            season_id=SEASON_IDS,
            standing_type=["TOTAL", "TOTAL", "TOTAL", "HOME", "total"],
            position=[1, 1, 1, 1, 0, 2],
            **dict.fromkeys(stat_columns, [*[1] * 20, 0, 3]),
        )
        return {"team_id": self.choice(TEAM_IDS), "form": self.choice(FORMS), **columns}

    def scorer(self):
        totals = dict.fromkeys(
            ("goals", "assists", "penalties", "played_matches"), [-1, 0, 1, 2, 3]
        )
        columns = self.row(
            competition_id=COMPETITION_IDS,
            season_id=SEASON_IDS,
            player_name=NAMES,
            nationality=COUNTRIES,
            team_id=TEAM_IDS,
        )
        return {"player_id": self.choice(PLAYER_IDS), **columns, **self.row(**totals)}

    def snapshots(self, make_row, count):
        load_times = [self.instant(DAYS[:-3]) for _ in range(9)] + [
            DAYS[-3],
            *[DAYS[-3] + TIME_OFFSETS[2]] * 3,
        ]
        rows = [
            {**make_row(), "loaded_at": self.choice(load_times)} for _ in range(count)
        ]
        rows += self.choices(rows, k=count // 5)
        return [
            {**row, "id": row_id}
            for row, row_id in zip(rows, self.sample(range(-5, 5000), len(rows)))
        ]

    def team_entry(self):
        area = self.object(name=COUNTRIES[:3])
        valid_names = ["Ash"] * 30
        return self.identified(
            [*TEAM_IDS, *range(20, 30)],
            name=valid_names + NAMES,
            tla=valid_names + NAMES,
            area=[area],
            founded=[1900],
            Crest=[[]],
        )

    def teams_body(self):
        return {"count": 1, "teams": self.several(self.team_entry, 5)}

    def envelope(self):
        competition = self.object(id=COMPETITION_IDS, name=NAMES)
        return self.object(
            competition=[competition],
            season=[self.object(id=SEASON_IDS, startDate=NAMES)],
        )

    def match_entry(self):
        full_time, half_time = (
            self.object(home=[0, 1, 2], away=[0, 1, 2]) for _ in range(2)
        )
        home, away = (self.object(id=TEAM_IDS, name=NAMES) for _ in range(2))
        return self.identified(
            [*range(60), 2**45],
            season=[self.object(id=SEASON_IDS)],
            matchday=[1, 2],
            stage=NAMES,
            utcDate=KICKOFF_TEXTS,
            status=STATUSES,
            homeTeam=[home],
            awayTeam=[away],
            score=[
                self.object(
                    winner=["DRAW"],
                    duration=["EXTRA_TIME"],
                    fullTime=[full_time],
                    halfTime=[half_time],
                )
            ],
            referees=[[], self.several(lambda: self.object(name=NAMES), 3)],
        )

    def matches_body(self):
        return {
            **self.envelope(),
            "matches": self.several(lambda: _with_group(self.match_entry()), 7),
        }

    def standings_body(self):
        def make_entry():
            return self.object(
                position=[1, 2],
                team=[self.identified(TEAM_IDS, name=NAMES)],
                points=[0, 3],
                form=FORMS,
            )

        def make_table():
            return self.object(
                type=["TOTAL", "HOME"], table=[[], *[self.several(make_entry, 7)] * 9]
            )

        return {
            **self.envelope(),
            "standings": [_with_group(make_table()), _with_group(make_table())],
        }

    def scorers_body(self):
        def make_entry():
            player = self.identified(PLAYER_IDS, name=NAMES, nationality=COUNTRIES)
            return {
                "player": player,
                **self.object(
                    team=[self.object(id=TEAM_IDS)], goals=[0, 1], assists=[0, 1]
                ),
            }

        return {**self.envelope(), "scorers": self.several(make_entry, 6)}

    def text(self, body, list_key):
        payload = json.dumps(
            body, indent=self.choice([None, 1]), ensure_ascii=self.random() < 0.5
        )
        if self.random() > 0.06:
            return payload
        malformed = [
            None,
            "",
            "<html>",
            "null",
            payload[:-1],
            f"[{payload}]",
            f"{payload} x",
            payload + payload,
            f"{payload}]",
        ]
        list_edge_cases = [
            json.dumps(variant)
            for variant in (
                {list_key: None},
                {list_key: []},
                {list_key.upper(): [{"id": 1}]},
            )
        ]
        return self.choice(malformed + list_edge_cases)

    def repeated(self, rows):
        rows = rows + self.choices(rows, k=len(rows) // 4)
        return self.sample(rows, len(rows))

    def responses(self, list_key, run_times, make_body):
        requests = [
            (code, run_at)
            for code in CODES
            for run_at in run_times
            if self.random() > 0.02
        ]
        return self.repeated(
            [
                {
                    "competition_code": code,
                    "run_at": run_at,
                    "season": (
                        self.choice([*[None] * 12, 2022, 2023])
                        if code in CODES[:3]
                        else None
                    ),
                    "body": self.text(make_body(), list_key),
                }
                for code, run_at in requests
            ]
        )

    def redeliveries(self, run_times):
        body_factories = {
            name: getattr(self, f"{name}_body")
            for name in ("teams", "matches", "standings", "scorers")
        }
        return self.repeated(
            [
                {
                    "competition_code": code,
                    "run_at": run_at,
                    "dataset": name,
                    "body": self.text(make_body(), name),
                }
                | {"delivered_at": DAYS[-1] + timedelta(days=days)}
                for code in [*CODES, "NEVER ASKED"]
                for run_at in run_times
                for name, make_body in body_factories.items()
                for days in self.sample(range(1, 4), self.choice([0, 1, 2, 2]))
            ]
        )

    def lookups(self, run_times):
        def make_competition():
            return self.object(
                id=COMPETITION_IDS,
                code=CODES,
                name=NAMES,
                area=[self.object(name=COUNTRIES)],
            )

        endpoints = {
            "competitions": lambda: {
                "id": 99,
                "competitions": self.several(make_competition, 4),
            },
            "competitions/PL": make_competition,
            "competitions/PD": make_competition,
            "competitions-old": make_competition,
            "teams/1": self.team_entry,
            "teams/2": self.team_entry,
            "teams": self.team_entry,
        }
        return self.repeated(
            [
                {
                    "endpoint": endpoint,
                    "run_at": run_at,
                    "body": self.text(make_body(), "competitions"),
                }
                for endpoint, make_body in endpoints.items()
                for run_at in run_times
            ]
        )
