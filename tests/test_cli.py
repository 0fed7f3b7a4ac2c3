import pytest

from tests.support import (
    assert_same_rows,
    index_by_key,
    run_reference_query,
    match_entry,
    make_match_response,
    pull,
    make_raw_tables,
    save_files,
    values,
    write_tables,
)
from touchline.cli import main
from touchline.feeds import MATCHES, SCORERS
from touchline.plans.dashboard.refresh import read_extract
from touchline.streaming.monitoring import PULL_STATES
from touchline.tables import DIM_DATES, DIM_TEAMS, FACT_MATCHES, STAR_SCHEMA


@pytest.fixture
def folders(tmp_path, warehouse):
    """Return source and target CLI arguments for one run of three competitions, with B missing its scorers feed."""
    incomplete_pull = pull(2, "B")
    del incomplete_pull[SCORERS]
    source = write_tables(
        tmp_path / "raw", make_raw_tables(pull(1, "A"), incomplete_pull, pull(3, "C"))
    )
    return ["--source", source, "--target", warehouse.root]


def test_failed_pull_aborts_run_and_sets_exit_code(spark, folders, warehouse, tmp_path):
    assert main(["load", *folders, "--report", str(tmp_path / "report")], spark) == 1
    report_df = spark.read.parquet(str(tmp_path / "report"))
    assert values(report_df, "competition_code", "outcome") == [
        ("A", "loaded"),
        ("B", "failed"),
        ("C", "skipped"),
    ]
    assert values(warehouse.read(DIM_TEAMS), "team_id") == [(1,)]
    assert warehouse.read(DIM_DATES).isEmpty()


def test_end_to_end_from_setup_to_dashboard(spark, folders, warehouse, tmp_path):
    assert main(["setup", "--target", warehouse.root], spark) == 0
    assert all(warehouse.version(table) for table in STAR_SCHEMA)
    assert main(["load", *folders, "--competitions", "C", "A"], spark) == 0

    correction = make_match_response(
        match_entry(1, score=(0, 4)), competition_id=1, run_at="2025-03-05"
    )
    write_tables(tmp_path / "raw", {MATCHES.raw: [correction]})
    assert main(["update", "matches", *folders, "--since", "2025-03-05"], spark) == 0

    for command in ("deduplicate", "repair", "compact"):
        assert main([command, "--target", warehouse.root], spark) == 0
    # Team 2 occurs only in matches, and teams 101 and 103 only in standings.
    assert index_by_key(warehouse.read(DIM_TEAMS), "team_id").keys() == {
        1,
        2,
        3,
        101,
        103,
    }

    assert (
        main(
            [
                "refresh",
                "--target",
                warehouse.root,
                "--extracts",
                str(tmp_path / "extracts"),
            ],
            spark,
        )
        == 0
    )
    head_to_head_df = read_extract(spark, str(tmp_path / "extracts"), "head_to_head")
    assert values(head_to_head_df, "competition_id", "a_goals", "b_goals") == [
        (1, 0, 4),
        (3, 1, 0),
    ]

    leader_filter_args = ["--where", "position = 1", "--output", str(tmp_path / "out")]
    assert (
        main(
            ["run", "derive_standings", "--data", warehouse.root, *leader_filter_args],
            spark,
        )
        == 0
    )
    assert values(
        spark.read.parquet(str(tmp_path / "out")), "competition_id", "team_id"
    ) == [(1, 2), (3, 1)]

    assert (
        main(
            ["publish", "--target", warehouse.root, "--to", str(tmp_path / "star")],
            spark,
        )
        == 0
    )
    league_filter_args = ["--competitions", "3", "--output", str(tmp_path / "league")]
    assert (
        main(
            [
                "run",
                "derive_standings",
                "--data",
                str(tmp_path / "star"),
                *league_filter_args,
            ],
            spark,
        )
        == 0
    )
    assert values(
        spark.read.parquet(str(tmp_path / "league")), "competition_id", "team_id"
    ) == [(3, 1), (3, 2)]


def test_run_writes_derived_table_to_target(spark, odd_dir, warehouse):
    path_args = ["--data", odd_dir, "--target", warehouse.root]
    assert main(["run", "team_history", *path_args], spark) == 0
    assert_same_rows(
        warehouse.read_as_published("team_history"),
        run_reference_query(odd_dir, "team_history"),
    )
    with pytest.raises(SystemExit, match="--output"):
        main(["run", "top_scorers", *path_args], spark)


def test_load_reads_saved_documents(spark, warehouse, tmp_path):
    files = {
        f"{feed.name}/competition_code=A/20250301T060000Z.json": row["body"]
        for feed, row in pull(1, "A").items()
    }
    save_files(tmp_path / "saved", files)
    source_args = ["--layout", "documents", "--source", str(tmp_path / "saved")]
    assert main(["load", *source_args, "--target", warehouse.root], spark) == 0
    assert [warehouse.read(table).count() for table in STAR_SCHEMA] == [1, 1, 1, 2, 1]


def test_load_deduplicates_matches_across_seasons_in_one_run(
    spark, warehouse, tmp_path
):
    run = "competition_code=A/20250301T060000Z"
    files = {
        f"{feed.name}/{run}.json": row["body"] for feed, row in pull(21, "A").items()
    }
    for season, ids in ((2022, (1, 2)), (2023, (11, 12, 2))):
        files[f"matches/{run}_{season}.json"] = make_match_response(
            *(match_entry(n, home=season) for n in ids)
        )["body"]
    save_files(tmp_path / "saved", files)
    for _ in range(2):
        source_args = ["--layout", "documents", "--source", str(tmp_path / "saved")]
        assert main(["load", *source_args, "--target", warehouse.root], spark) == 0
        stored = values(warehouse.read(FACT_MATCHES), "match_id", "home_team_id")
        assert sorted(stored) == [(1, 2022), (2, 2022), (11, 2023), (12, 2023), (21, 1)]


def test_stream_command(spark, folders, warehouse):
    assert main(["stream", "pull-assembly", *folders], spark) == 0
    states = values(warehouse.read(PULL_STATES), "competition_code", "state", "missing")
    assert states == [
        ("A", "ready", ""),
        ("B", "incomplete", "scorers"),
        ("C", "ready", ""),
    ]


def test_list_prints_description_for_every_job(capsys):
    assert main(["list"]) == 0
    assert all(len(line.split()) > 3 for line in capsys.readouterr().out.splitlines())
