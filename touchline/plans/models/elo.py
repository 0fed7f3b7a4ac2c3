"""Elo ratings with one rating period per calendar month.

Months are processed sequentially because each depends on the previous one. Matches within a month are independent
and are rated in one distributed step, so the iteration count depends on the number of months, not on data volume.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, count, isnull, signum, trunc

from touchline.operators.results import goal_margin, results_by_team
from touchline.sources.scratch import ScratchSpace, new_scratch_dir
from touchline.sources.warehouse import read_table
from touchline.tables import BIGINT, DATE, DOUBLE, FACT_MATCHES, Table

INITIAL_RATING = 1500.0
K_FACTOR = 20.0
# Rating difference at which a team's expected score is ten times its opponent's.
RATING_SCALE = 400.0

# `gained` is the cumulative rating change at month end. Teams that did not play have null `month_start` and `matches`.
_ELO_STATE = Table(
    "elo_standing",
    key=("team_id",),
    columns={
        "team_id": BIGINT,
        "month_start": DATE,
        "matches": BIGINT,
        "gained": DOUBLE,
    },
)

_MONTHLY_UPDATE_SQL = """
    WITH gaps AS (
        SELECT meeting.*, coalesce(opponent.gained, 0) - coalesce(team.gained, 0) AS gap
        FROM {meetings} AS meeting
        LEFT JOIN {standing} AS team ON team.team_id = meeting.team_id
        LEFT JOIN {standing} AS opponent ON opponent.team_id = meeting.opponent_id
        WHERE meeting.month_start = :month
    ), rated AS (
        SELECT *, :k_factor * (score - matches / (1 + pow(10, gap / :scale))) AS gain FROM gaps
    ), changes AS (
        SELECT stack(2, team_id, gain, opponent_id, -gain) AS (team_id, gained), month_start, matches FROM rated
        UNION ALL
        SELECT team_id, gained, NULL, NULL FROM {standing}
    )
    SELECT team_id, max(month_start) AS month_start, sum(matches) AS matches, sum(gained) AS gained
    FROM changes
    GROUP BY team_id
"""


def compute_monthly_ratings(matches: DataFrame) -> DataFrame:
    """Compute each team's rating at the end of every month in which it played."""
    spark = matches.sparkSession
    matchups = (
        results_by_team(matches, "match_date")
        .where(col("team_id") < col("opponent_id"))
        .groupBy(
            trunc("match_date", "month").alias("month_start"), "team_id", "opponent_id"
        )
        .agg(
            count("*").alias("matches"),
            F.sum((signum(goal_margin()) + 1) / 2).alias("score"),
        )
        .orderBy("month_start", "team_id", "opponent_id")
    )
    state, output_dirs = _ELO_STATE.empty(spark), []
    with ScratchSpace(spark) as scratch:
        # Matchups are sorted by month to enable data skipping on each iteration's month filter.
        matchups, metrics = scratch.save_measured(
            matchups, months=collect_set("month_start")
        )
        for month in sorted(metrics["months"]):
            parameters = {"month": month, "k_factor": K_FACTOR, "scale": RATING_SCALE}
            updated = spark.sql(
                _MONTHLY_UPDATE_SQL, parameters, meetings=matchups, standing=state
            )
            # The idle=false partition is this month's output; idle=true is only needed by the next iteration.
            output_dir = new_scratch_dir(spark, "ratings")
            updated.withColumn("idle", isnull("month_start")).write.partitionBy(
                "idle"
            ).parquet(str(output_dir))
            state = spark.read.schema(_ELO_STATE.schema).parquet(str(output_dir))
            if output_dirs:
                output_dirs[-1].remove("idle=true")
            output_dirs.append(output_dir)
    if output_dirs:
        state = spark.read.schema(_ELO_STATE.schema).parquet(
            *(f"{path}/idle=false" for path in output_dirs)
        )
    return state.withColumn("rating", INITIAL_RATING + col("gained")).drop("gained")


def elo_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly Elo ratings on a single scale across all competitions.

    Returns one row per team and month in which it played, with its month-end rating. All matches in a month use the
    ratings from the start of that month, with no adjustment for home advantage.
    """
    return compute_monthly_ratings(read_table(spark, data_dir, FACT_MATCHES))
