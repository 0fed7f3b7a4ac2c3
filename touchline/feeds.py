"""Definitions of the four feed datasets and their mappings from JSON keys to warehouse columns."""

from __future__ import annotations

from collections.abc import Callable, Collection
from dataclasses import dataclass, replace

from pyspark.sql import Column
from pyspark.sql.types import ArrayType, DataType, StructField, StructType

from touchline.functions.text import empty_if_null, joined_names
from touchline.tables import (
    DIM_SCORERS,
    DIM_TEAMS,
    FACT_MATCHES,
    INT,
    STANDINGS_SNAPSHOT,
    TEXT,
    TIMESTAMP,
    Table,
)

# Competition codes used when a job requires a list and none is provided.
DEFAULT_COMPETITIONS = ("PL", "PD", "BL1")

# A pull is the data fetched for one competition in one run: at most one response per dataset.
PULL_KEY = ("competition_code", "run_at")

_RESPONSE_COLUMNS = {"competition_code": TEXT, "run_at": TIMESTAMP, "body": TEXT}
_NAME_ARRAY_TYPE = ArrayType(StructType([StructField("name", TEXT)]))


@dataclass(frozen=True)
class Field:
    """Mapping from a dotted JSON path to a warehouse column.

    `default` applies when the key or any parent object is missing; an explicit null is preserved.
    `convert` transforms the JSON value, parsed as `json_type`, into the column value.
    """

    column: str
    path: str
    default: str | int | None = None
    convert: Callable[[Column], Column] | None = None
    json_type: DataType | None = None


@dataclass(frozen=True, eq=False)
class Feed:
    """A dataset whose response bodies contain an array under the key `name`.

    `envelope` paths are relative to the body root, and `entry` paths to an array element. When entries are
    nested one level deeper, under `inner_list`, `section` paths are relative to the outer element.
    """

    name: str
    raw: Table
    table: Table
    checked_id: str
    entry: tuple[Field, ...]
    envelope: tuple[Field, ...] = ()
    section: tuple[Field, ...] = ()
    inner_list: str | None = None

    def only(self, *columns: str) -> Feed:
        """Return a copy of the feed pruned to `columns` and `checked_id`, so the parser skips all other keys."""
        selected_columns = {*columns, self.checked_id}
        return replace(
            self,
            entry=_select_fields(self.entry, selected_columns),
            envelope=_select_fields(self.envelope, selected_columns),
            section=_select_fields(self.section, selected_columns),
        )


def _select_fields(
    fields: tuple[Field, ...], columns: Collection[str]
) -> tuple[Field, ...]:
    return tuple(field for field in fields if field.column in columns)


TEAMS = Feed(
    "teams",
    raw=Table("raw_teams", PULL_KEY, _RESPONSE_COLUMNS),
    table=DIM_TEAMS,
    checked_id="team_id",
    entry=(
        Field("team_id", "id"),
        Field("team_name", "name"),
        Field("short_name", "shortName", ""),
        Field("tla", "tla", ""),
        Field("country", "area.name", ""),
        Field("founded", "founded"),
        Field("stadium", "venue", ""),
        Field("club_colors", "clubColors", ""),
        Field("website", "website", ""),
    ),
)

MATCHES = Feed(
    "matches",
    raw=Table("raw_matches", PULL_KEY, {**_RESPONSE_COLUMNS, "season": INT}),
    table=FACT_MATCHES,
    checked_id="match_id",
    envelope=(
        Field("competition_id", "competition.id"),
        Field("competition_name", "competition.name", ""),
    ),
    entry=(
        Field("match_id", "id"),
        Field("season_id", "season.id"),
        Field("matchday", "matchday"),
        Field("stage", "stage", ""),
        Field("utc_date", "utcDate"),
        Field("status", "status"),
        Field("home_team_id", "homeTeam.id"),
        Field("home_team_name", "homeTeam.name", ""),
        Field("away_team_id", "awayTeam.id"),
        Field("away_team_name", "awayTeam.name", ""),
        Field("home_score_fulltime", "score.fullTime.home"),
        Field("away_score_fulltime", "score.fullTime.away"),
        Field("home_score_halftime", "score.halfTime.home"),
        Field("away_score_halftime", "score.halfTime.away"),
        Field("winner", "score.winner"),
        Field("duration", "score.duration", "REGULAR"),
        Field("referees", "referees", convert=joined_names, json_type=_NAME_ARRAY_TYPE),
    ),
)

STANDINGS = Feed(
    "standings",
    raw=Table("raw_standings", PULL_KEY, _RESPONSE_COLUMNS),
    table=STANDINGS_SNAPSHOT,
    checked_id="team_id",
    envelope=(
        Field("competition_id", "competition.id", 0),
        Field("competition_name", "competition.name", ""),
        Field("season_id", "season.id", 0),
        Field("season_start", "season.startDate", ""),
        Field("season_end", "season.endDate", ""),
    ),
    section=(Field("standing_type", "type", "TOTAL"),),
    inner_list="table",
    entry=(
        Field("position", "position", 0),
        Field("team_id", "team.id", 0),
        Field("team_name", "team.name", ""),
        Field("played_games", "playedGames", 0),
        Field("won", "won", 0),
        Field("draw", "draw", 0),
        Field("lost", "lost", 0),
        Field("goals_for", "goalsFor", 0),
        Field("goals_against", "goalsAgainst", 0),
        Field("goal_difference", "goalDifference", 0),
        Field("points", "points", 0),
        Field("form", "form", convert=empty_if_null),
    ),
)

SCORERS = Feed(
    "scorers",
    raw=Table("raw_scorers", PULL_KEY, _RESPONSE_COLUMNS),
    table=DIM_SCORERS,
    checked_id="player_id",
    envelope=(
        Field("competition_id", "competition.id"),
        Field("competition_name", "competition.name", ""),
        Field("season_id", "season.id"),
    ),
    entry=(
        Field("player_id", "player.id"),
        Field("player_name", "player.name", ""),
        Field("nationality", "player.nationality", ""),
        Field("team_id", "team.id"),
        Field("team_name", "team.name", ""),
        Field("goals", "goals"),
        Field("assists", "assists"),
        Field("penalties", "penalties"),
        Field("played_matches", "playedMatches"),
    ),
)

FEEDS = (TEAMS, MATCHES, STANDINGS, SCORERS)

# Raw responses from the competition and team detail endpoints.
RAW_LOOKUPS = Table(
    "raw_lookups",
    ("endpoint", "run_at"),
    {"endpoint": TEXT, "run_at": TIMESTAMP, "body": TEXT},
)

# Responses redelivered after their original run. They apply to an existing pull and never create a new one.
REDELIVERIES = Table(
    "redeliveries",
    (*PULL_KEY, "dataset", "delivered_at"),
    {**_RESPONSE_COLUMNS, "dataset": TEXT, "delivered_at": TIMESTAMP},
)
