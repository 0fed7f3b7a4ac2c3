"""Check physical plans for optimizations that matter at scale but are visible even on small tables."""

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from tests.support import executed_plan, settings, values
from touchline.feeds import FEEDS, MATCHES
from touchline.operators.flatten import explode_valid_entries
from touchline.operators.incremental import build_valid_candidates
from touchline.operators.keyed import (
    lookup_join,
    find_duplicate_candidates,
    skew_join,
    key_range_filter,
)
from touchline.plans.dashboard.fixtures import league_filter, match_star_join
from touchline.plans.dashboard.standings import latest_standings
from touchline.plans.dashboard.teams import (
    head_to_head,
    home_away_performance,
    recent_form,
)
from touchline.plans.maintenance.snapshot_upkeep import build_validity_periods
from touchline.sources.warehouse import read_table
from touchline.tables import STANDINGS_SNAPSHOT

NO_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": -1}


@pytest.fixture(autouse=True)
def whole_plans(spark):
    with settings(
        spark,
        {
            "spark.sql.maxMetadataStringLength": 10_000,
            "spark.sql.debug.maxToStringFields": 1000,
        },
    ):
        yield


def count_shuffles(plan):
    return len(re.findall(r"\bExchange ", plan))


def columns_read(plan):
    (schema,) = re.findall(r"ReadSchema: struct<(.*)>", plan)
    return set(re.findall(r"(\w+):", schema))


@pytest.mark.parametrize("feed", FEEDS, ids=lambda feed: feed.name)
def test_explode_valid_entries_parses_json_once_without_shuffle_or_python_udf(
    spark, odd_dir, feed
):
    plan = executed_plan(
        explode_valid_entries(read_table(spark, odd_dir, feed.raw), feed)
    )
    assert plan.count("from_json(") == 1
    assert count_shuffles(plan) == 0 and "Python" not in plan


def test_build_valid_candidates_parses_only_ids(spark, odd_dir):
    plan = executed_plan(
        build_valid_candidates(read_table(spark, odd_dir, MATCHES.raw), MATCHES)
    )
    assert "StructField(id," in plan and "homeTeam" not in plan


def test_report_prunes_columns_pushes_down_filters_and_shuffles_once(spark, odd_dir):
    plan = executed_plan(home_away_performance(spark, odd_dir))
    home_away_columns = {
        f"{side}_{column}"
        for side in ("home", "away")
        for column in ("team_id", "score_fulltime")
    }
    assert columns_read(plan) == {
        "competition_id",
        "season_id",
        "status",
        *home_away_columns,
    }
    assert "EqualTo(status,FINISHED)" in plan
    assert count_shuffles(plan) == 1


def test_league_and_team_filters_are_pushed_down(spark, sample_dir, odd_dir):
    assert "In(competition_id" in executed_plan(league_filter(spark, sample_dir))
    assert "In(home_team_id, [1,2])" in executed_plan(
        head_to_head(spark, odd_dir, pair=(1, 2))
    )
    assert "EqualTo(competition_id,7)" in executed_plan(
        recent_form(spark, sample_dir).where("competition_id = 7")
    )


def test_recent_form_applies_window_group_limit_before_single_shuffle(spark, odd_dir):
    plan = executed_plan(recent_form(spark, odd_dir))
    assert re.search(r"Exchange .*\n.*WindowGroupLimit .* 5, Partial", plan)
    assert count_shuffles(plan) == 1


def test_ordered_scans_of_small_groups_share_one_shuffle(spark, odd_dir):
    assert (
        count_shuffles(
            executed_plan(
                build_validity_periods(read_table(spark, odd_dir, STANDINGS_SNAPSHOT))
            )
        )
        == 1
    )


def test_latest_standings_does_not_shuffle_snapshot_history(spark, odd_dir):
    assert count_shuffles(executed_plan(latest_standings(spark, odd_dir))) == 0


def test_dimension_joins_respect_broadcast_threshold(spark, odd_dir):
    assert (
        executed_plan(match_star_join(spark, odd_dir)).count("BroadcastHashJoin") == 3
    )
    with settings(spark, NO_BROADCAST):
        assert "Broadcast" not in executed_plan(match_star_join(spark, odd_dir))


def test_skew_join_splits_hot_key_when_joining_to_own_aggregate(spark):
    df = spark.range(60_000, numPartitions=8).withColumn(
        "key", expr("if(id % 3 = 0, 0, id)")
    )
    skew_conf = {
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": 2,
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        "spark.sql.shuffle.partitions": 24,
    }
    with settings(spark, {**NO_BROADCAST, **skew_conf}):
        joined_df = skew_join(df, df.groupBy("key").count(), ["key"])
        assert "skew=true" in executed_plan(
            joined_df.groupBy("key").agg(F.sum(col("id") / col("count")))
        )


def test_lookup_join_prefilters_large_table_with_broadcast_semi_join(spark):
    batch_df = spark.range(-1, 2)
    lookup_df = spark.range(5_000_000).withColumn("twice", 2 * col("id"))
    joined_df = lookup_join(batch_df, lookup_df, ["id"])
    assert values(joined_df, "id", "twice") == [(-1, None), (0, 0), (1, 2)]
    assert re.search(r"BroadcastHashJoin .* LeftSemi", executed_plan(joined_df))


def test_key_range_filter_skips_files_outside_batch_range(spark, tmp_path):
    spark.range(4000, numPartitions=4).write.parquet(str(tmp_path / "table"))
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        filtered_df = spark.read.parquet(str(tmp_path / "table")).where(
            key_range_filter(spark.range(1200, 1300), ["id"])
        )
        assert len(filtered_df.collect()) == 100
    scan = filtered_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert scan.metrics().apply("numOutputRows").value() == 1000


def test_find_duplicate_candidates_treats_nulls_as_equal(spark):
    df = spark.createDataFrame(
        list(enumerate(["a", None, "", "a", None, "A"])), "id int, text string"
    )
    assert values(find_duplicate_candidates(df, ["text"]), "id") == [
        (0,),
        (1,),
        (3,),
        (4,),
    ]
