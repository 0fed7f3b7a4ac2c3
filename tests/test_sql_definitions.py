"""Test that every job with a SQL definition returns the same columns, types and rows as that query."""

import pytest

from tests.support import assert_same_rows, run_selected_jobs, run_sql, settings
from touchline.catalog import jobs
from touchline.operators.ordered import MAX_GROUP_ROWS
from touchline.sql_definitions import get_sql_definitions

DEFINITIONS = get_sql_definitions()
DEFINED_JOBS = sorted(jobs().keys() & DEFINITIONS.keys())

JOBS_WITH_ORDERED_GROUPS = [
    "cumulative_goals",
    "derive_standings",
    "duplicate_fixtures",
    "match_change_log",
    "player_careers",
    "scorer_consistency",
    "season_over_season",
    "standings_before_match",
    "standings_compaction",
    "standings_head_to_head_tiebreak",
    "table_by_matchday",
    "team_history",
    "team_streaks",
]


@pytest.fixture(scope="module")
def sample_results(request, spark, sample_dir):
    return run_selected_jobs(request, spark, sample_dir)


@pytest.fixture(scope="module")
def odd_results(request, spark, odd_dir):
    return run_selected_jobs(request, spark, odd_dir)


@pytest.fixture(scope="module")
def split_results(request, spark, odd_dir):
    """Run the jobs with auto-broadcast disabled and a row limit low enough to split groups across tasks."""
    with settings(
        spark, {MAX_GROUP_ROWS: 7, "spark.sql.autoBroadcastJoinThreshold": -1}
    ):
        return run_selected_jobs(request, spark, odd_dir)


def assert_matches_sql(results, input_dir, job_name):
    actual = results[job_name].result()
    expected = run_sql(input_dir, DEFINITIONS[job_name])
    assert expected.num_rows > 0
    assert (actual.schema.names, actual.schema.types) == (
        expected.schema.names,
        expected.schema.types,
    )
    assert_same_rows(actual.to_pylist(), expected.to_pylist())


@pytest.mark.parametrize("name", DEFINED_JOBS)
def test_job_matches_sql_on_sample_data(sample_results, sample_dir, name):
    assert_matches_sql(sample_results, sample_dir, name)


@pytest.mark.parametrize("name", DEFINED_JOBS)
def test_job_matches_sql_on_edge_case_data(odd_results, odd_dir, name):
    assert_matches_sql(odd_results, odd_dir, name)


@pytest.mark.parametrize("name", JOBS_WITH_ORDERED_GROUPS)
def test_job_matches_sql_when_groups_are_split(split_results, odd_dir, name):
    assert_matches_sql(split_results, odd_dir, name)
