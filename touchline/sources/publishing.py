"""Publish plain Parquet tables at fixed paths for dashboards and other external consumers.

    <root>/<name>.parquet/part-*.parquet

New tables are staged and replace the existing ones only after all writes succeed. Previous versions are archived
under `<root>/superseded`. The swap is not atomic: the path is missing while it runs, which on an object store takes
as long as copying the table.
"""

from __future__ import annotations

from collections.abc import Sequence
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from touchline.sources.filesystem import HadoopPath, ManagedFolder

# Marks a directory as published by this library and safe to replace. Readers skip files with a leading underscore.
_PUBLISH_MARKER = "_published"


class PublishTransaction:
    """Context manager that publishes all staged tables on exit, or discards them if the block raises."""

    def __init__(self, spark: SparkSession, root: str):
        self._spark, self._root = spark, str(root)
        self._drafts: dict[str, ManagedFolder] = {}
        self._schemas: dict[str, StructType] = {}

    def __enter__(self) -> PublishTransaction:
        return self

    def __exit__(self, exc_type: type | None, *exc_info: object) -> None:
        for name, staging_dir in self._drafts.items():
            if exc_type:
                staging_dir.remove()
                continue
            path = self._path(name)
            if path.exists():
                path.move_to(
                    HadoopPath(
                        self._spark, f"{self._root}/superseded/{name}-{uuid4().hex}"
                    )
                )
            staging_dir.move_to(path)
        self._drafts = {}

    def write(
        self, name: str, df: DataFrame, partitioned_by: Sequence[str] = ()
    ) -> None:
        path = self._path(name)
        if (
            path.exists()
            and not HadoopPath(self._spark, f"{path}/{_PUBLISH_MARKER}").exists()
        ):
            raise FileExistsError(
                f"{path} was not published by this library, and is not replaced"
            )
        staging_dir = ManagedFolder(self._spark, f"{self._root}/drafts", name)
        self._drafts[name], self._schemas[name] = staging_dir, df.schema
        # Write empty tables unpartitioned so readers still have a file to get the schema from.
        if partitioned_by and not df.isEmpty():
            df.hint("rebalance", *map(col, partitioned_by)).write.partitionBy(
                *partitioned_by
            ).parquet(str(staging_dir))
        else:
            df.write.parquet(str(staging_dir))
        HadoopPath(self._spark, f"{staging_dir}/{_PUBLISH_MARKER}").create_text("")

    def read(self, name: str) -> DataFrame:
        """Read a written table from staging inside the `with` block, or from its published path afterwards."""
        schema = self._schemas[name]
        path = self._drafts.get(name) or self._path(name)
        return self._spark.read.schema(schema).parquet(str(path)).select(*schema.names)

    def _path(self, name: str) -> HadoopPath:
        return HadoopPath(self._spark, f"{self._root}/{name}.parquet")
