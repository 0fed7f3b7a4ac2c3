import json
import re

import pytest
from pyspark.sql.functions import length, spark_partition_id

from tests.support import (
    assert_same_rows,
    index_by_key,
    run_reference_query,
    executed_plan,
    pull,
    save_files,
    settings,
    read_table_rows,
    utc,
    values,
)
from touchline.feeds import FEEDS, MATCHES, RAW_LOOKUPS, TEAMS
from touchline.operators.flatten import deduplicate_responses
from touchline.plans.loading.landing_ingest import QUARANTINED_DOCUMENTS, ingest_landing
from touchline.sources.landing import read_landing, write_landing
from touchline.sources.saved_documents import read_documents
from touchline.sources.service import Service, ingest_lookups, ingest_competitions
from touchline.sources.warehouse import ParquetWarehouse, read_table


def answered(data_dir, feed):
    rows = read_table_rows(data_dir, feed.raw)
    return {
        (row["competition_code"], row["run_at"]): row
        for row in rows
        if row["body"] is not None
    }


def test_landing_round_trip_and_partition_pruning(spark, odd_dir, tmp_path):
    write_landing(read_table(spark, odd_dir, MATCHES.raw), MATCHES, str(tmp_path))
    expected = answered(odd_dir, MATCHES).values()
    assert_same_rows(read_landing(spark, str(tmp_path), MATCHES), expected)

    filtered_df = read_landing(
        spark, str(tmp_path), MATCHES, competitions=["PL", "PD"], season=2022
    )
    expected_filtered = [
        row
        for row in expected
        if row["competition_code"] in ("PL", "PD") and row["season"] == 2022
    ]
    assert expected_filtered
    assert_same_rows(filtered_df, expected_filtered)
    assert re.search(r"PartitionFilters: \[.*shard.*season", executed_plan(filtered_df))


def test_invalid_documents_are_quarantined_once_with_raw_body(spark, odd_dir, tmp_path):
    for feed in FEEDS:
        write_landing(read_table(spark, odd_dir, feed.raw), feed, str(tmp_path))
    for _ in range(2):
        ingest_landing(spark, str(tmp_path))

    bodies = {
        (feed.name, *key): row["body"]
        for feed in FEEDS
        for key, row in answered(odd_dir, feed).items()
    }
    verdicts = index_by_key(
        run_reference_query(odd_dir, "extract_checkpoint"), *QUARANTINED_DOCUMENTS.key
    )
    actual = index_by_key(
        ParquetWarehouse(spark, tmp_path).read(QUARANTINED_DOCUMENTS),
        *QUARANTINED_DOCUMENTS.key,
    )
    assert {key: (row["reason"], row["body"]) for key, row in actual.items()} == {
        key: (verdicts[key]["verdict"], body)
        for key, body in bodies.items()
        if verdicts[key]["verdict"] != "ok"
    }


def test_read_documents_returns_full_body_and_path_metadata(spark, tmp_path):
    # The second document is intentionally truncated.
    documents = {
        "matches/competition_code=007/20250301T060000Z.json": '{\n "matches": [{"id": 1}]\n}',
        "matches/competition_code=B/20250302T233000Z_2021.json": '{"matches": [',
    }
    save_files(
        tmp_path, {**documents, "matches/competition_code=B/notes.txt": "ignored"}
    )
    valid_body, truncated_body = documents.values()

    assert values(
        read_documents(spark, str(tmp_path), MATCHES), *MATCHES.raw.columns
    ) == [
        ("007", utc("2025-03-01 06:00"), valid_body, None),
        ("B", utc("2025-03-02 23:30"), truncated_body, 2021),
    ]
    assert values(read_documents(spark, str(tmp_path), MATCHES, ["B"]), "body") == [
        (truncated_body,)
    ]


def test_read_documents_raises_on_filename_without_run_timestamp(spark, tmp_path):
    save_files(tmp_path, {"teams/competition_code=A/latest.json": "{}"})
    with pytest.raises(Exception, match="latest.json"):
        read_documents(spark, str(tmp_path), TEAMS).collect()


def test_ingest_stores_responses_and_null_body_for_failed_requests(spark, tmp_path):
    # Stub the API with local files and a dummy token.
    bodies = {
        f"competitions/A/{feed.name}": response["body"]
        for feed, response in pull(1, "A").items()
    }
    bodies |= {
        "competitions/A/matches?season=2021": "past",
        "teams/1": json.dumps({"id": 1}),
    }
    save_files(tmp_path / "service", bodies)
    api_config = Service((tmp_path / "service").as_uri(), token="made-up")
    raw_dir = str(tmp_path / "raw")

    ingest_competitions(
        spark, api_config, raw_dir, ["A", "B"], utc("2025-03-01"), season=2021
    )
    ingest_lookups(spark, api_config, raw_dir, ["teams/1"], utc("2025-03-02"))

    assert values(
        read_table(spark, raw_dir, TEAMS.raw), "competition_code", "run_at", "body"
    ) == [
        ("A", utc("2025-03-01"), bodies["competitions/A/teams"]),
        ("B", utc("2025-03-01"), None),
    ]
    assert values(read_table(spark, raw_dir, MATCHES.raw), "season", "body") == [
        (2021, "past"),
        (2021, None),
    ]
    assert values(read_table(spark, raw_dir, RAW_LOOKUPS), "endpoint", "body") == [
        ("teams/1", bodies["teams/1"])
    ]


def test_responses_are_partitioned_by_uncompressed_size(spark):
    # 800 MB of synthetic, highly compressible response bodies.
    responses = spark.range(8000, numPartitions=8).selectExpr(
        "string(id) AS competition_code",
        "timestamp_seconds(id) AS run_at",
        "rpad(id, 100000, ' ') AS body",
    )
    with settings(spark, {"spark.sql.shuffle.partitions": 2}):
        sizes = deduplicate_responses(responses).select(
            spark_partition_id().alias("task"), length("body").alias("n")
        )
        partition_sizes = [size for _, size in sizes.groupBy("task").sum("n").collect()]
    assert sum(partition_sizes) == 800_000_000 and max(partition_sizes) < 80_000_000
