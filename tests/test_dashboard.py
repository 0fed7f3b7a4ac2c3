import pyarrow.parquet as pq
import pytest

from tests.support import (
    assert_same_rows,
    index_by_key,
    run_reference_query,
    make_dataframe,
    collect_rows,
    settings,
    make_match_row,
    read_table_rows,
    values,
    write_tables,
)
from touchline.catalog import jobs
from touchline.plans.dashboard.fixtures import league_filter, filter_league_fixtures
from touchline.plans.dashboard.league_pages import PAGES, dashboard_league_pages
from touchline.plans.dashboard.refresh import dashboard_refresh
from touchline.plans.dashboard.selection import resolve_competition_ids
from touchline.plans.dashboard.star_export import warehouse_publish
from touchline.plans.dashboard.teams import head_to_head
from touchline.sources.publishing import PublishTransaction
from touchline.sources.scratch import ScratchSpace
from touchline.tables import FACT_MATCHES, STAR_SCHEMA

EXTRACT_DEFINITIONS = {
    "live_standings": "latest_standings",
    "top_scorers": "top_scorers",
    "home_and_away": "home_away_performance",
    "recent_form": "recent_form",
    "team_cards": "dashboard_refresh",
}


def test_pages_match_reference_queries_on_selected_leagues(spark, odd_dir, tmp_path):
    root = str(tmp_path / "pages")
    ids = {
        row["competition_id"] for row in run_reference_query(odd_dir, "league_filter")
    }
    filtered_tables = {
        table: [
            row
            for row in read_table_rows(odd_dir, table)
            if row.get("competition_id", min(ids)) in ids
        ]
        for table in STAR_SCHEMA
    }
    filtered_dir = write_tables(tmp_path / "selection", filtered_tables)
    assert dashboard_league_pages(spark, odd_dir, ["NONE"], root).isEmpty()
    overview = collect_rows(dashboard_league_pages(spark, odd_dir, target=root))
    with pytest.raises(FileNotFoundError):
        dashboard_league_pages(spark, str(tmp_path / "mistyped"), [7], root)

    for name, page in PAGES.items():
        expected = run_reference_query(filtered_dir, name)
        assert expected
        assert_same_rows(pq.read_table(f"{root}/{name}.parquet").to_pylist(), expected)
        overview_rows = [row for row in overview if row["page"] == name]
        expected_with_ids = [
            {"competition_id": None, "season_id": None, **row} for row in expected
        ]
        expected_values = values(
            expected_with_ids, "competition_id", "season_id", *page.shown
        )
        assert (
            values(
                overview_rows,
                "competition_id",
                "season_id",
                "value_1",
                "value_2",
                "value_3",
            )
            == expected_values
        )


@pytest.mark.parametrize("name", [*PAGES, "team_results", "form_points"])
def test_competition_filter_is_pushed_down_to_every_scan(
    spark, odd_dir, monkeypatch, name
):
    step_dfs, original_save = [], ScratchSpace.save
    monkeypatch.setattr(
        ScratchSpace,
        "save",
        lambda scratch, df: step_dfs.append(df) or original_save(scratch, df),
    )
    with settings(spark, {"spark.sql.maxMetadataStringLength": 10_000}):
        step_dfs.append(jobs()[name](spark, odd_dir, competitions=[7]))
        plans = "\n".join(
            df._jdf.queryExecution().executedPlan().toString() for df in step_dfs
        )
    tables = [
        f"{table.name}.parquet"
        for table in STAR_SCHEMA
        if "competition_id" in table.columns
    ]
    scans = [
        line for line in plans.splitlines() if any(table in line for table in tables)
    ]
    assert scans and all("EqualTo(competition_id,7)" in scan for scan in scans)


def test_resolves_mixed_competition_codes_and_ids(spark, odd_dir):
    id_by_code = dict(
        values(
            run_reference_query(odd_dir, "league_filter"),
            "competition_code",
            "competition_id",
        )
    )
    assert resolve_competition_ids(spark, odd_dir, ["PL", "NONE", 123, 123]) == sorted(
        [id_by_code["PL"], 123]
    )


def test_publish_exports_upserted_matches_as_plain_parquet_idempotently(
    spark, odd_dir, tmp_path
):
    expected = values(
        run_reference_query(odd_dir, "upsert_matches"), *FACT_MATCHES.columns
    )
    for _ in range(2):
        warehouse_publish(spark, odd_dir, str(tmp_path))
        with pytest.raises(FileNotFoundError):
            warehouse_publish(spark, str(tmp_path / "mistyped"), str(tmp_path))
        assert (
            values(read_table_rows(tmp_path, FACT_MATCHES), *FACT_MATCHES.columns)
            == expected
        )
    assert (tmp_path / "fact_matches.parquet" / "year=2025").is_dir()


def test_publish_rolls_back_instead_of_overwriting_unmanaged_directory(spark, tmp_path):
    with PublishTransaction(spark, tmp_path) as first_txn:
        first_txn.write("numbers", spark.range(1))
    (tmp_path / "foreign.parquet").mkdir()
    with pytest.raises(FileExistsError), PublishTransaction(
        spark, tmp_path
    ) as second_txn:
        second_txn.write("numbers", spark.range(5))
        second_txn.write("foreign", spark.range(5))
    assert values(first_txn.read("numbers"), "id") == [(0,)]


def test_multiple_codes_can_map_to_one_competition(spark):
    matches = make_dataframe(
        spark, FACT_MATCHES, [make_match_row(1), make_match_row(2, competition_id=10)]
    )
    assert values(
        filter_league_fixtures(matches, {"A": 9, "B": 9}),
        "competition_code",
        "match_id",
    ) == [("A", 1), ("B", 1)]


def test_head_to_head_pair_filter_ignores_team_order(spark, odd_dir):
    expected = index_by_key(
        run_reference_query(odd_dir, "head_to_head"), "team_a_id", "team_b_id"
    )[1, 2]
    assert_same_rows(head_to_head(spark, odd_dir, pair=(2, 1)), [expected])


def test_league_filter_returns_no_rows_for_unknown_or_empty_codes(spark, odd_dir):
    assert league_filter(spark, odd_dir, ["NONE"]).isEmpty()
    assert league_filter(spark, odd_dir, []).isEmpty()
