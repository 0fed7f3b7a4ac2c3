"""Helpers for applying vectorised functions to text columns, in slices that limit memory use per task."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    xxhash64,
)

from touchline.llm.arrays import chunks

SLICE_BYTES = 1 << 20
# Fixed cost added to each row's text size, to bound the row count of a slice of very short texts.
_ROW_OVERHEAD_BYTES = 64


def sanitize_text(text: Column | str = "text") -> Column:
    """Convert a column to valid UTF-8, replacing nulls with empty strings."""
    column = col(text) if isinstance(text, str) else text
    return make_valid_utf8(coalesce(column.cast("string"), lit("")))


def iter_slices(*texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield row slices of about `max_bytes` of text. An oversized row gets its own slice and is never split."""
    return chunks(
        sum(pc.binary_length(column).to_numpy().astype(int) for column in texts)
        + _ROW_OVERHEAD_BYTES,
        max_bytes,
    )


def apply_text_udf(
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    text: Column | str = "text",
    max_bytes: int = SLICE_BYTES,
) -> Column:
    """Apply `func` to slices of a text column as an Arrow UDF."""

    def process_batch(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(texts[chunk]) for chunk in iter_slices(texts, max_bytes=max_bytes)]
        )

    # Mark the UDF as nondeterministic so Spark does not evaluate it again for a filter on its result.
    return arrow_udf(process_batch, return_type).asNondeterministic()(
        sanitize_text(text)
    )


def map_slices(
    df: DataFrame, func: Callable[[pa.RecordBatch], dict], schema: str
) -> DataFrame:
    """Map `func`, which returns a dict of columns, over slices of `df`. Input string columns must not contain nulls."""
    text_cols = [name for name, dtype in df.dtypes if dtype == "string"]

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in iter_slices(*(batch[name] for name in text_cols)):
                yield pa.record_batch(func(batch[chunk]))

    return df.mapInArrow(process_batches, schema)


def to_struct_array(**fields: object) -> pa.StructArray:
    return pa.record_batch(fields).to_struct_array()


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name, prefixing `name` with underscores until it matches no column of `df`."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name = f"_{name}"
    return name


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Expand a struct into top-level columns, replacing existing columns with the same names."""
    temp_col = unique_column_name(df, "result")
    struct_df = df.withColumn(temp_col, struct)
    fields = struct_df.schema[temp_col].dataType.names
    return struct_df.withColumns(
        {field: col(temp_col)[field] for field in fields}
    ).drop(temp_col)


def row_key() -> Column:
    """Build a 128-bit hash key that distinguishes documents even when ids are null or duplicated."""
    text = coalesce(col("text").cast("string"), lit(""))
    return F.struct(
        xxhash64(text).alias("of_text"),
        xxhash64("doc_id", lit(0), text).alias("of_both"),
    )
