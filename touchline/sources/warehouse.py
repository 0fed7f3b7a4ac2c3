"""A versioned Parquet warehouse, and the interface it shares with the relational database backend.

If a job fails, an in-place overwrite loses the table and an append leaves a partial batch. To make writes atomic,
each one goes to a new directory and is committed by a small version file that lists the table's current paths:

    <root>/<table>/rows-<random>/part-*.parquet
    <root>/<table>/versions/0000000007.json

Committed files are immutable. A merge therefore rewrites only the files that contain a changed row, and a copy of
the warehouse shares its files with the original. An unversioned `<root>/<table>.parquet`, partitioned or not, is
treated as version 0 of the table. Each table supports one writer at a time.
"""

from __future__ import annotations

import json
import logging
import re
from bisect import bisect_left
from collections.abc import Iterable, Sequence
from dataclasses import asdict, dataclass, replace
from typing import Protocol
from urllib.parse import unquote, urlsplit

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, count, lit
from pyspark.sql.types import DataType

from touchline.operators.keyed import skew_join, union_all, key_range_filter
from touchline.sources.filesystem import HadoopPath, ManagedFolder
from touchline.sources.scratch import new_scratch_dir
from touchline.tables import Table

log = logging.getLogger(__name__)


class Warehouse(Protocol):
    """Interface for the target of an incremental load."""

    spark: SparkSession

    def create(self, table: Table) -> None:
        """Create the table if it does not exist."""

    def read(self, table: Table, must_exist: bool = False) -> DataFrame:
        """Read the table. A missing table reads as empty unless `must_exist` is set; any other failure raises."""

    def append(self, table: Table, df: DataFrame) -> DataFrame:
        """Append rows, matching columns by name, and return them as written.

        Creates the table if it is missing. Undeclared columns are not part of the table, but stay in the result.
        """

    def delete(self, table: Table, keys_df: DataFrame) -> None:
        """Delete the rows whose key is in `keys_df`."""


@dataclass(frozen=True)
class TableVersion:
    """A committed version of a table. The writer can use `note` to record which input it was built from."""

    number: int
    paths: list[str]
    note: str | None = None
    columns: str | None = None


@dataclass(frozen=True)
class MergeResult:
    """The retained and newly written rows of a table after a merge. `written` includes undeclared columns."""

    kept: DataFrame
    written: DataFrame


_NO_VERSION = TableVersion(0, [])


class ParquetWarehouse:
    """Versioned Parquet tables under one root directory."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = str(root)

    def version(self, table: Table) -> TableVersion | None:
        """Return the table's current version, or None if the table does not exist."""
        committed = self._published(table.name)
        if committed:
            return committed
        unversioned_path = HadoopPath(self.spark, f"{self.root}/{table.name}.parquet")
        return (
            TableVersion(0, [str(unversioned_path)])
            if unversioned_path.exists()
            else None
        )

    def create(self, table: Table) -> None:
        if not self.version(table):
            self._publish(table, _NO_VERSION, [])

    def read(self, table: Table, must_exist: bool = False) -> DataFrame:
        """Read a snapshot of the table's current version. Later writes do not affect the result."""
        current = self.version(table)
        if must_exist and not current:
            raise FileNotFoundError(f"There is no table {table.name} in {self.root}")
        return self._scan(table, current.paths if current else [])

    def read_as_published(self, table_name: str) -> DataFrame:
        """Read a table by name, using the schema recorded in its latest version file."""
        committed = self._published(table_name)
        if not committed:
            raise FileNotFoundError(f"There is no table {table_name} in {self.root}")
        return self.spark.read.schema(DataType.fromDDL(committed.columns)).parquet(
            *committed.paths
        )

    def append(self, table: Table, df: DataFrame) -> DataFrame:
        current = self.version(table) or _NO_VERSION
        new_paths, written_df = self._write(table, df)
        if new_paths or current is _NO_VERSION:
            self._publish(table, current, current.paths + new_paths)
        return written_df

    def replace(
        self, table: Table, df: DataFrame, note: str | None = None
    ) -> DataFrame:
        """Overwrite the table with `df`, stored in a single new directory, and return the rows as written."""
        current = self.version(table) or _NO_VERSION
        new_paths, written_df = self._write(table, df)
        self._publish(table, current, new_paths, note)
        return written_df

    def merge(
        self,
        table: Table,
        df: DataFrame,
        on: Sequence[Sequence[str]] = (),
        note: str | None = None,
    ) -> MergeResult:
        """Upsert `df`, replacing existing rows that match on any key in `on` (by default, the table's key)."""
        current = self.version(table) or _NO_VERSION
        new_paths, written_df = self._write(table, df)
        retained_paths = (
            self._rewrite_without(table, current, written_df, on or [table.key])
            if new_paths
            else current.paths
        )
        if new_paths or note != current.note or current is _NO_VERSION:
            self._publish(table, current, retained_paths + new_paths, note)
        return MergeResult(self._scan(table, retained_paths), written_df)

    def delete(self, table: Table, keys_df: DataFrame) -> None:
        """Delete the rows whose key is in `keys_df`, committing a new version if any match."""
        current = self.version(table) or _NO_VERSION
        retained_paths = self._rewrite_without(table, current, keys_df, [table.key])
        if retained_paths != current.paths:
            self._publish(table, current, retained_paths)

    def copy_to(self, target: ParquetWarehouse, tables: Iterable[Table]) -> None:
        """Shallow-clone the tables into `target`. No data is copied until the clone is modified."""
        for table in tables:
            current = self.version(table)
            if current:
                target._publish(table, _NO_VERSION, current.paths, current.note)

    def _version_file(self, table_name: str, version_number: int) -> HadoopPath:
        return HadoopPath(
            self.spark, f"{self.root}/{table_name}/versions/{version_number:010d}.json"
        )

    def _published(self, table_name: str) -> TableVersion | None:
        """Return the latest committed version, if any. Numbers are contiguous, so binary search avoids a listing."""

        def is_missing(version_number: int) -> bool:
            return not self._version_file(table_name, version_number).exists()

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        latest_number = (
            bisect_left(range(upper_bound), True, upper_bound // 2 + 1, key=is_missing)
            - 1
        )
        if not latest_number:
            return None
        version = TableVersion(
            **json.loads(self._version_file(table_name, latest_number).read_text())
        )
        root = str(HadoopPath(self.spark, self.root))
        return replace(
            version,
            paths=[
                path if urlsplit(path).scheme else f"{root}/{path}"
                for path in version.paths
            ],
        )

    def _scan(
        self, table: Table, paths: Sequence[str], *extra_columns: Column
    ) -> DataFrame:
        """Read `paths`. An unversioned table's files are read separately, as their paths may hold partition columns."""
        paths_by_base: dict[str | None, list[str]] = {}
        for path in paths:
            write_dir = _get_write_dir(table, path)
            paths_by_base.setdefault(
                write_dir if write_dir.endswith(".parquet") else None, []
            ).append(path)
        scans = [
            self.spark.read.schema(table.schema)
            .options(
                **(
                    {"basePath": base_path}
                    if base_path and base_path not in scan_paths
                    else {}
                )
            )
            .parquet(*scan_paths)
            .select(*table.columns, *extra_columns)
            for base_path, scan_paths in paths_by_base.items()
        ]
        return union_all(scans) if scans else table.empty(self.spark)

    def _write(self, table: Table, df: DataFrame) -> tuple[list[str], DataFrame]:
        """Write `df` to a new, uncommitted directory. Return the new paths (none for an empty batch) and the rows."""
        write_dir = ManagedFolder(self.spark, f"{self.root}/{table.name}", "rows")
        df = table.conform(df.orderBy(*table.key) if table.clustered else df)
        observation = Observation()
        df.observe(observation, count("*").alias("rows")).write.parquet(str(write_dir))
        row_count = observation.get["rows"]
        log.info("Wrote %d rows for %s", row_count, table.name)
        if not row_count:
            write_dir.remove()
            return [], df.where(lit(False))
        return [str(write_dir)], self.spark.read.schema(df.schema).parquet(
            str(write_dir)
        )

    def _rewrite_without(
        self,
        table: Table,
        current: TableVersion,
        deletes_df: DataFrame,
        on: Sequence[Sequence[str]],
    ) -> list[str]:
        """Rewrite affected files without the rows that share a key with `deletes_df`, and return all retained paths."""

        def join_deletes(
            df: DataFrame, join_keys: Sequence[str], how: str
        ) -> DataFrame:
            keys_df = deletes_df.select(*join_keys)
            return skew_join(
                df,
                keys_df if join_keys == table.key else keys_df.distinct(),
                join_keys,
                how,
            )

        if not current.paths:
            return []
        existing_df = self._scan(
            table, current.paths, col("_metadata.file_path").alias("file")
        )
        matched_files_df = union_all(
            join_deletes(
                existing_df.where(key_range_filter(deletes_df, keys)), keys, "left_semi"
            ).select("file")
            for keys in on
        )
        # Safe to collect: these are only file names, fewer than Spark already holds to plan the scan.
        affected_files = {
            _to_hadoop_path(row.file) for row in matched_files_df.distinct().collect()
        }
        if not affected_files:
            return current.paths

        unaffected_paths = self._paths_without(table, current.paths, affected_files)
        retained_df = self._scan(table, sorted(affected_files))
        for keys in on:
            retained_df = join_deletes(retained_df, keys, "left_anti")
        rewritten_paths, _ = self._write(table, retained_df)
        return unaffected_paths + rewritten_paths

    def _paths_without(
        self, table: Table, paths: Sequence[str], excluded_files: set[str]
    ) -> list[str]:
        """Return `paths` without `excluded_files`. Only directories containing one are expanded into their files."""
        affected_dirs = {
            _get_write_dir(table, file) for file in excluded_files.difference(paths)
        }
        expanded_files = map(
            _to_hadoop_path, self._scan(table, sorted(affected_dirs)).inputFiles()
        )
        return sorted({*paths, *expanded_files} - affected_dirs - excluded_files)

    def _publish(
        self,
        table: Table,
        previous: TableVersion,
        paths: list[str],
        note: str | None = None,
    ) -> None:
        if previous.columns and (
            dropped_columns := set(DataType.fromDDL(previous.columns).names)
            - table.columns.keys()
        ):
            raise ValueError(
                f"{table.name} has columns that this job would lose: {', '.join(sorted(dropped_columns))}"
            )
        # Store paths under the root as relative paths, so the whole warehouse can be relocated.
        root = str(HadoopPath(self.spark, self.root))
        relative_paths = [path.removeprefix(f"{root}/") for path in paths]
        version = TableVersion(
            previous.number + 1, relative_paths, note, table.schema.simpleString()
        )
        self._version_file(table.name, version.number).create_text(
            json.dumps(asdict(version), indent=1)
        )


def _get_write_dir(table: Table, path: str) -> str:
    """Return the output directory of the write that produced `path`, above any partition directories."""
    match = re.fullmatch(
        rf"(.*/(?:rows-\w+|{re.escape(table.name)}\.parquet))(?:/[^/]+=[^/]*)*(?:/[^/]+)?",
        path,
    )
    return match[1] if match else path


def _to_hadoop_path(uri: str) -> str:
    """Normalize a file URI reported by Spark to Hadoop's path format: no percent-encoding and no empty host."""
    parts = urlsplit(uri)
    host = f"//{parts.netloc}" if parts.netloc else ""
    return f"{parts.scheme}:{host}{unquote(parts.path)}"


def read_table(spark: SparkSession, data_dir: str, table: Table) -> DataFrame:
    """Read an input table with its declared schema. Unlike a load target, it must exist."""
    return ParquetWarehouse(spark, data_dir).read(table, must_exist=True)


def create_scratch_warehouse(spark: SparkSession) -> ParquetWarehouse:
    """Create an empty warehouse in the shared scratch directory."""
    return ParquetWarehouse(spark, str(new_scratch_dir(spark, "warehouse")))


def get_output_warehouse(
    spark: SparkSession, target_dir: str | None
) -> ParquetWarehouse:
    """Return the warehouse for a job's derived tables: at `target_dir` if given, otherwise a new scratch warehouse."""
    return (
        ParquetWarehouse(spark, target_dir)
        if target_dir
        else create_scratch_warehouse(spark)
    )


def create_working_copy(
    spark: SparkSession, data_dir: str, *tables: Table
) -> ParquetWarehouse:
    """Shallow-clone `tables` into a scratch warehouse, for runs that must not modify the originals."""
    working_copy = create_scratch_warehouse(spark)
    ParquetWarehouse(spark, data_dir).copy_to(working_copy, tables)
    return working_copy
