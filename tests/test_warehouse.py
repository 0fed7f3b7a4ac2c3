import shutil
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlsplit

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import col, lit, raise_error

from tests.support import Outage, make_dataframe, outage, values, write_tables
from touchline.operators.incremental import append_new_rows
from touchline.sources.filesystem import HadoopPath
from touchline.sources.scratch import (
    CHECKPOINT_DIR,
    ScratchSpace,
    clear_scratch,
    materialize,
    get_checkpoint_dir,
)
from touchline.sources.warehouse import (
    ParquetWarehouse,
    read_table,
    create_working_copy,
)
from touchline.tables import BIGINT, TEXT, Table

NOTES = Table("notes", ("id",), {"id": BIGINT, "text": TEXT})


def notes(spark, **id_by_text):
    return make_dataframe(
        spark,
        NOTES,
        [{"id": note_id, "text": text} for text, note_id in id_by_text.items()],
    )


def stored(warehouse):
    return values(warehouse.read(NOTES), "id", "text")


def test_append_resolves_columns_by_name_and_excludes_extra_columns_from_table(
    spark, warehouse
):
    reordered_df = notes(spark, a=1).select(
        lit("x").alias("source"), "text", col("id").cast("int")
    )
    written_df = warehouse.append(NOTES, reordered_df)
    assert values(written_df, "source") == [("x",)]
    assert warehouse.read(NOTES).schema == NOTES.schema
    assert stored(ParquetWarehouse(spark, warehouse.root)) == [(1, "a")]


def test_merge_rewrites_only_files_with_changed_rows(spark, warehouse):
    unchanged_files = warehouse.append(NOTES, notes(spark, a=1)).inputFiles()
    warehouse.append(NOTES, notes(spark, b=2, c=3).coalesce(1))
    pre_merge_df = warehouse.read(NOTES)

    warehouse.merge(NOTES, notes(spark, d=3, e=4))

    assert stored(warehouse) == [(1, "a"), (2, "b"), (3, "d"), (4, "e")]
    assert set(unchanged_files) <= set(warehouse.read(NOTES).inputFiles())
    assert values(pre_merge_df, "text") == [("a",), ("b",), ("c",)]


def test_consecutive_merges_rewrite_files_in_same_directory(spark, tmp_path):
    for note_id in (1, 2, 3):
        warehouse_dir = write_tables(
            tmp_path / "ware house 100%", {NOTES: [{"id": note_id, "text": "old"}]}
        )
    warehouse = ParquetWarehouse(spark, warehouse_dir)
    warehouse.merge(NOTES, notes(spark, a=1))
    warehouse.merge(NOTES, notes(spark, b=2))
    assert stored(warehouse) == [(1, "a"), (2, "b"), (3, "old")]


def test_writes_preserve_partition_columns(spark, tmp_path):
    notes(spark, a=1, b=2, c=3).write.partitionBy("id").parquet(
        str(tmp_path / "notes.parquet")
    )
    warehouse = ParquetWarehouse(spark, tmp_path)
    warehouse.append(NOTES, notes(spark, d=4))
    warehouse.merge(NOTES, notes(spark, e=1))
    warehouse.delete(NOTES, notes(spark, b=2))
    assert warehouse.read(NOTES).schema == NOTES.schema
    assert stored(warehouse) == [(1, "e"), (3, "c"), (4, "d")]


def test_replace_rejects_schema_that_drops_columns(spark, warehouse):
    warehouse.append(NOTES, notes(spark, a=1))
    with pytest.raises(ValueError, match="would lose: text"):
        warehouse.replace(Table("notes", ("id",), {"id": BIGINT}), spark.range(1))
    assert stored(warehouse) == [(1, "a")]


def test_latest_version_lookup_uses_few_filesystem_calls(warehouse, monkeypatch):
    warehouse.create(NOTES)
    for version_number in range(1, 70):
        assert warehouse.version(NOTES).number == version_number
        warehouse._publish(NOTES, warehouse.version(NOTES), [])
    checked_paths = []
    original_exists = HadoopPath.exists
    monkeypatch.setattr(
        HadoopPath,
        "exists",
        lambda path: checked_paths.append(path) or original_exists(path),
    )
    assert warehouse.version(NOTES).number == 70 and len(checked_paths) <= 14


def test_delete_and_replace_can_empty_table(spark, warehouse):
    warehouse.append(NOTES, notes(spark, a=1))
    warehouse.delete(NOTES, notes(spark, a=1, unknown=2))
    assert stored(warehouse) == []
    warehouse.append(NOTES, notes(spark, b=2))
    warehouse.replace(NOTES, notes(spark))
    assert stored(warehouse) == []
    assert warehouse.read_as_published(NOTES.name).schema == NOTES.schema


def test_failed_writes_leave_table_unchanged(spark, warehouse, monkeypatch):
    warehouse.append(NOTES, notes(spark, a=1))
    with pytest.raises(SparkRuntimeException):
        warehouse.replace(NOTES, spark.range(5).withColumn("text", raise_error("lost")))
    with outage(monkeypatch, NOTES), pytest.raises(Outage):
        warehouse.merge(NOTES, notes(spark, b=1))
    assert stored(warehouse) == [(1, "a")]


def test_version_file_cannot_be_overwritten(spark, tmp_path):
    version_file = HadoopPath(spark, tmp_path / "1.json")
    version_file.create_text("first")
    with pytest.raises(FileExistsError):
        version_file.create_text("second")
    assert version_file.read_text() == "first"


def test_writes_to_working_copy_leave_source_unchanged(spark, tmp_path):
    source_dir = write_tables(
        tmp_path, {NOTES: [{"id": 1, "text": "a"}, {"id": 2, "text": "b"}]}
    )
    original_files = sorted(tmp_path.rglob("*"))
    working_copy = create_working_copy(spark, source_dir, NOTES)
    working_copy.merge(NOTES, notes(spark, c=2))

    assert stored(working_copy) == [(1, "a"), (2, "c")]
    assert stored(ParquetWarehouse(spark, source_dir)) == [(1, "a"), (2, "b")]
    assert sorted(tmp_path.rglob("*")) == original_files


def test_copied_warehouse_reads_files_from_new_location(spark, warehouse, tmp_path):
    warehouse.append(NOTES, notes(spark, a=1))
    copied_warehouse = ParquetWarehouse(
        spark, shutil.copytree(warehouse.root, tmp_path / "elsewhere")
    )
    assert stored(copied_warehouse) == [(1, "a")]
    assert all(
        "/elsewhere/" in file for file in copied_warehouse.read(NOTES).inputFiles()
    )


def test_reading_missing_table_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        read_table(spark, str(tmp_path), NOTES)


def test_corrupt_target_table_is_not_treated_as_empty(spark, tmp_path):
    # The file is corrupted on purpose.
    (tmp_path / "notes.parquet").write_text("no Parquet here")
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        append_new_rows(ParquetWarehouse(spark, tmp_path), NOTES, notes(spark, a=1))


def test_scratch_tables_are_stored_in_checkpoint_dir_and_deleted_on_exit(spark):
    with ScratchSpace(spark) as scratch:
        scratch_file = Path(
            urlsplit(scratch.save(notes(spark, a=1)).inputFiles()[0]).path
        )
        assert (
            scratch_file.is_relative_to(urlsplit(get_checkpoint_dir(spark)).path)
            and scratch_file.exists()
        )
    assert not scratch_file.exists()


def test_clear_scratch_preserves_directories_of_other_applications(spark):
    other_app_dir = Path(get_checkpoint_dir(spark)) / "touchline-of-another-application"
    other_app_dir.mkdir()
    scratch_file = Path(urlsplit(materialize(notes(spark, a=1)).inputFiles()[0]).path)
    clear_scratch(spark)
    assert other_app_dir.exists() and not scratch_file.exists()


def test_checkpoint_dir_is_required_on_cluster():
    cluster_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    configured_session = SimpleNamespace(
        conf={CHECKPOINT_DIR: "hdfs:///shared"}, sparkContext=cluster_context
    )
    assert get_checkpoint_dir(configured_session) == "hdfs:///shared"
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR):
        get_checkpoint_dir(SimpleNamespace(conf={}, sparkContext=cluster_context))
