"""The star schema: names, column types, length limits and keys of the warehouse tables."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
    VarcharType,
)

INT = IntegerType()
BIGINT = LongType()
DOUBLE = DoubleType()
DATE = DateType()
TIMESTAMP = TimestampType()
TEXT = StringType()
VARCHAR = VarcharType


@dataclass(frozen=True, eq=False)
class Table:
    """A table definition. Length limits are used only for validation; strings are never truncated on write.

    `indexed` lists the non-key columns to index in a database for dashboard lookups. A `clustered` table is sorted
    by key on write, so a small update touches few files.
    """

    name: str
    key: tuple[str, ...]
    columns: dict[str, DataType]
    indexed: tuple[str, ...] = ()
    clustered: bool = False

    @property
    def length_limits(self) -> dict[str, int]:
        return {
            name: data_type.length
            for name, data_type in self.columns.items()
            if isinstance(data_type, VARCHAR)
        }

    @property
    def schema(self) -> StructType:
        return StructType(
            [StructField(name, self.type_of(name)) for name in self.columns]
        )

    def type_of(self, column: str) -> DataType:
        data_type = self.columns[column]
        return TEXT if isinstance(data_type, VARCHAR) else data_type

    def types_of(self, *columns: str) -> dict[str, DataType]:
        return {name: self.type_of(name) for name in columns}

    def conform(self, df: DataFrame) -> DataFrame:
        """Reorder and cast columns to the table's schema, matching by name. Extra columns are kept at the end."""
        extra_fields = [field for field in df.schema if field.name not in self.columns]
        return df.to(StructType([*self.schema, *extra_fields]))

    def empty(self, spark: SparkSession) -> DataFrame:
        """Return an empty DataFrame with the table's schema, built so the optimizer can eliminate joins against it."""
        return spark.sql(
            f"SELECT inline(CAST(array() AS array<{self.schema.simpleString()}>))"
        ).where("false")


DIM_TEAMS = Table(
    "dim_teams",
    key=("team_id",),
    columns={
        "team_id": BIGINT,
        "team_name": VARCHAR(100),
        "short_name": VARCHAR(50),
        "tla": VARCHAR(10),
        "country": VARCHAR(50),
        "founded": INT,
        "stadium": VARCHAR(100),
        "club_colors": VARCHAR(50),
        "website": VARCHAR(200),
        "loaded_at": TIMESTAMP,
    },
)

DIM_DATES = Table(
    "dim_dates",
    key=("date_id",),
    columns={
        "date_id": BIGINT,
        "full_date": DATE,
        "day": INT,
        "month": INT,
        "year": INT,
        "day_of_week": INT,
        "matchday": INT,
    },
)

FACT_MATCHES = Table(
    "fact_matches",
    key=("match_id",),
    columns={
        "match_id": BIGINT,
        "competition_id": BIGINT,
        "competition_name": VARCHAR(100),
        "season_id": BIGINT,
        "matchday": INT,
        "stage": VARCHAR(50),
        "utc_date": VARCHAR(50),
        "match_date": DATE,
        "match_timestamp": TIMESTAMP,
        "status": VARCHAR(20),
        "home_team_id": BIGINT,
        "home_team_name": VARCHAR(100),
        "away_team_id": BIGINT,
        "away_team_name": VARCHAR(100),
        "home_score_fulltime": INT,
        "away_score_fulltime": INT,
        "home_score_halftime": INT,
        "away_score_halftime": INT,
        "winner": VARCHAR(20),
        "duration": VARCHAR(20),
        "referees": VARCHAR(200),
        "day": INT,
        "month": INT,
        "year": INT,
        "day_of_week": INT,
        "loaded_at": TIMESTAMP,
    },
    indexed=("match_date", "home_team_id", "away_team_id"),
)

STANDINGS_SNAPSHOT = Table(
    "standings_snapshot",
    key=("id",),
    columns={
        "id": BIGINT,
        "competition_id": BIGINT,
        "competition_name": VARCHAR(100),
        "season_id": BIGINT,
        "season_start": VARCHAR(20),
        "season_end": VARCHAR(20),
        "standing_type": VARCHAR(20),
        "position": INT,
        "team_id": BIGINT,
        "team_name": VARCHAR(100),
        "played_games": INT,
        "won": INT,
        "draw": INT,
        "lost": INT,
        "goals_for": INT,
        "goals_against": INT,
        "goal_difference": INT,
        "points": INT,
        "form": VARCHAR(20),
        "loaded_at": TIMESTAMP,
    },
    indexed=("team_id",),
)

DIM_SCORERS = Table(
    "dim_scorers",
    key=("id",),
    columns={
        "id": BIGINT,
        "competition_id": BIGINT,
        "competition_name": VARCHAR(100),
        "season_id": BIGINT,
        "player_id": BIGINT,
        "player_name": VARCHAR(100),
        "nationality": VARCHAR(50),
        "team_id": BIGINT,
        "team_name": VARCHAR(100),
        "goals": INT,
        "assists": INT,
        "penalties": INT,
        "played_matches": INT,
        "loaded_at": TIMESTAMP,
    },
    indexed=("competition_id", "team_id"),
)

STAR_SCHEMA = (DIM_TEAMS, DIM_DATES, FACT_MATCHES, STANDINGS_SNAPSHOT, DIM_SCORERS)
SNAPSHOT_TABLES = (STANDINGS_SNAPSHOT, DIM_SCORERS)
