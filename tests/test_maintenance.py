import pytest

from tests.support import (
    Outage,
    assert_same_rows,
    index_by_key,
    run_reference_query,
    make_dataframe,
    match_entry,
    make_match_response,
    outage,
    make_response,
    collect_rows,
    make_match_row,
    read_table_rows,
    values,
    write_tables,
)
from touchline.feeds import MATCHES, RAW_LOOKUPS, TEAMS
from touchline.plans.maintenance.inferred_members import repair_dimensions
from touchline.plans.maintenance.layout import compact
from touchline.plans.maintenance.league_totals import (
    STORED_TOTALS,
    LeagueTotals,
    update_league_totals,
)
from touchline.plans.maintenance.snapshot_upkeep import deduplicate_snapshots
from touchline.plans.maintenance.upserts import (
    merge_matches,
    merge_team_details,
    reload_seasons,
)
from touchline.plans.quality.feed_checks import (
    quarantine_violations,
    build_rejects_table,
)
from touchline.plans.quality.link_checks import orphan_references
from touchline.plans.quality.match_checks import find_duplicate_matches
from touchline.sources.warehouse import (
    ParquetWarehouse,
    read_table,
    create_working_copy,
)
from touchline.tables import DIM_TEAMS, FACT_MATCHES, SNAPSHOT_TABLES, STAR_SCHEMA


@pytest.mark.parametrize(
    ("update", "raw_table", "table", "definition"),
    [
        (merge_matches, MATCHES.raw, FACT_MATCHES, "upsert_matches"),
        (merge_team_details, RAW_LOOKUPS, DIM_TEAMS, "upsert_team_details"),
        (reload_seasons, MATCHES.raw, FACT_MATCHES, "season_backfill"),
    ],
)
def test_update_matches_reference_query_and_is_idempotent(
    spark, odd_dir, update, raw_table, table, definition
):
    warehouse = create_working_copy(spark, odd_dir, table)
    expected = [
        {name: row[name] for name in table.columns}
        for row in run_reference_query(odd_dir, definition)
    ]
    for _ in range(2):
        update(read_table(spark, odd_dir, raw_table), warehouse)
        assert_same_rows(warehouse.read(table), expected)


def test_deduplication_preserves_remaining_rows_and_is_idempotent(spark, odd_dir):
    warehouse = create_working_copy(spark, odd_dir, *SNAPSHOT_TABLES)
    removed = set(values(deduplicate_snapshots(warehouse), "table_name", "id"))
    for table in SNAPSHOT_TABLES:
        remaining = [
            row
            for row in read_table_rows(odd_dir, table)
            if (table.name, row["id"]) not in removed
        ]
        assert_same_rows(warehouse.read(table), remaining)
    assert deduplicate_snapshots(warehouse).isEmpty()


@pytest.mark.parametrize(
    "failing", [FACT_MATCHES, STORED_TOTALS.totals], ids=lambda table: table.name
)
def test_totals_apply_corrections_exactly_once_after_write_failure(
    spark, warehouse, monkeypatch, failing
):
    warehouse.append(
        FACT_MATCHES,
        make_dataframe(
            spark, FACT_MATCHES, [make_match_row(1), make_match_row(2, home=3, away=4)]
        ),
    )
    STORED_TOTALS.recount(warehouse)
    corrections = make_match_response(
        match_entry(1, score=(2, 2)), match_entry(2, home=3, away=4, status="CANCELLED")
    )
    with outage(monkeypatch, failing), pytest.raises(Outage):
        update_league_totals(
            make_dataframe(spark, MATCHES.raw, [corrections]), warehouse
        )

    new_response = make_match_response(
        match_entry(3, score=(0, 1)), run_at="2025-03-02"
    )
    for _ in range(2):
        update_league_totals(
            make_dataframe(spark, MATCHES.raw, [corrections, new_response]), warehouse
        )
        totals = values(
            warehouse.read(STORED_TOTALS.totals),
            "team_id",
            "played",
            "goals_for",
            "points",
        )
        assert totals == [(1, 2, 2, 1), (2, 2, 3, 4), (3, 0, 0, 0), (4, 0, 0, 0)]


def test_current_totals_update_incrementally_without_full_recompute(
    spark, warehouse, monkeypatch
):
    update_league_totals(
        make_dataframe(spark, MATCHES.raw, [make_match_response(match_entry(1))]),
        warehouse,
    )
    monkeypatch.delattr(LeagueTotals, "recount")
    for run_at, score in (("2025-03-02", (1, 0)), ("2025-03-03", (0, 2))):
        responses = make_dataframe(
            spark,
            MATCHES.raw,
            [make_match_response(match_entry(1, score=score), run_at=run_at)],
        )
        totals_df = update_league_totals(responses, warehouse)
    assert values(totals_df, "team_id", "played", "points") == [(1, 1, 0), (2, 1, 3)]


def test_repair_resolves_orphans_except_placeholder_and_is_idempotent(spark, odd_dir):
    warehouse = create_working_copy(spark, odd_dir, *STAR_SCHEMA)
    assert not repair_dimensions(warehouse).isEmpty()
    assert set(values(orphan_references(spark, warehouse.root), "missing_key")) == {
        (0,)
    }
    assert repair_dimensions(warehouse).isEmpty()


def test_repair_prefers_feed_data_and_replaces_inferred_members(spark, warehouse):
    def run_repair(*team_ids):
        teams = [
            {"id": team_id, "name": "Listed", "venue": f"Ground {team_id}"}
            for team_id in team_ids
        ]
        added_df = repair_dimensions(
            warehouse,
            make_dataframe(spark, TEAMS.raw, [make_response({"teams": teams})]),
        )
        return values(
            added_df.where("table_name = 'dim_teams'"), "key_id", "label", "origin"
        )

    warehouse.append(
        FACT_MATCHES,
        make_dataframe(
            spark, FACT_MATCHES, [make_match_row(1, away_team_name="Visitors")]
        ),
    )
    assert run_repair(1, 9) == [(1, "Listed", "feed"), (2, "Visitors", "facts")]
    assert run_repair(1, 2) == [(2, "Listed", "feed")]
    assert values(warehouse.read(DIM_TEAMS), "team_id", "stadium") == [
        (1, "Ground 1"),
        (2, "Ground 2"),
    ]


def test_compaction_preserves_all_rows(spark, data_dir):
    warehouse = create_working_copy(spark, data_dir, *STAR_SCHEMA)
    report = index_by_key(compact(warehouse), "table_name")
    for table in STAR_SCHEMA:
        rows = read_table_rows(data_dir, table)
        assert report[table.name]["row_count"] == len(rows)
        assert_same_rows(warehouse.read(table), rows)


def test_compaction_merges_small_files_into_one_sorted_file(spark, tmp_path):
    for match_id, competition_id in enumerate([9, 3, None, 9, 3]):
        write_tables(
            tmp_path,
            {FACT_MATCHES: [make_match_row(match_id, competition_id=competition_id)]},
        )
    warehouse = ParquetWarehouse(spark, tmp_path)
    assert values(
        compact(warehouse, [FACT_MATCHES]), "files_before", "files_after"
    ) == [(5, 1)]
    assert [row["match_id"] for row in collect_rows(warehouse.read(FACT_MATCHES))] == [
        2,
        1,
        4,
        0,
        3,
    ]


def test_invalid_rows_are_quarantined_without_truncation(spark, warehouse):
    teams = [{"id": 1, "tla": "x" * 10}, {"id": 1, "tla": "x" * 10 + " "}, {}]
    for _ in range(2):
        quarantine_violations(
            {
                TEAMS: make_dataframe(
                    spark, TEAMS.raw, [make_response({"teams": teams})]
                )
            },
            warehouse,
        )
    rejects = collect_rows(
        warehouse.read(build_rejects_table(TEAMS)).orderBy("entry_no")
    )
    assert [
        (row["tla"], [violation["rule"] for violation in row["violations"]])
        for row in rejects
    ] == [
        ("x" * 10 + " ", ["too_long", "repeated_key"]),
        ("", ["null_key"]),
    ]


def test_duplicate_matches_are_within_72_hours_and_not_transitive(spark):
    kickoffs = {
        1: "2025-01-04",
        2: "2025-01-01",
        3: "2025-01-07",
        4: "2025-01-10",
        5: "2025-01-13 00:00:00.000001",
    }
    matches = [
        make_match_row(match_id, kickoff=kickoff)
        for match_id, kickoff in kickoffs.items()
    ]
    matches.append(make_match_row(6, home=2, away=1, kickoff="2025-01-04"))
    duplicates_df = find_duplicate_matches(make_dataframe(spark, FACT_MATCHES, matches))
    assert values(duplicates_df, "match_id", "original_id", "seconds_apart") == [
        (2, 1, 259200),
        (3, 1, 259200),
        (4, 3, 259200),
    ]
