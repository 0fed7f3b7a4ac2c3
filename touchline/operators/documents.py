"""Strict, typed parsing of response bodies, in one pass on the JVM."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    concat,
    from_json,
    get,
    inline_outer,
    lit,
    to_json,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, DataType, StructField, StructType, VariantType

from touchline.feeds import Feed, Field
from touchline.tables import BIGINT, TEXT, Table

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "malformed",
}


def build_struct_type(path_types: Mapping[str, DataType]) -> StructType:
    """Build a nested struct schema from a mapping of dotted paths to data types."""
    fields: dict[str, dict[str, DataType]] = {}
    for path, data_type in path_types.items():
        key, _, subpath = path.partition(".")
        fields.setdefault(key, {})[subpath] = data_type
    return StructType(
        [
            StructField(key, nested[""] if "" in nested else build_struct_type(nested))
            for key, nested in fields.items()
        ]
    )


def build_array_type(path_types: Mapping[str, DataType]) -> ArrayType:
    return ArrayType(build_struct_type(path_types))


def field_types(fields: Iterable[Field], table: Table) -> dict[str, DataType]:
    """Map each path to its read type. Fields with a default use VARIANT to distinguish null from a missing key."""
    return {
        field.path: (
            VariantType()
            if field.default is not None
            else field.json_type or table.type_of(field.column)
        )
        for field in fields
    }


def extract_field(field: Field, table: Table, parent: Column) -> Column:
    """Extract a field's warehouse value from a struct parsed with `field_types`."""
    value = parent
    for key in field.path.split("."):
        value = value[key]
    if field.default is not None:
        data_type = table.type_of(field.column)
        # Spark interprets VARIANT casts per value. For numbers, casting via a string is faster.
        raw_value = value if data_type == TEXT else to_json(value)
        value = when(value.isNull(), field.default).otherwise(
            raw_value.try_cast(data_type)
        )
    return field.convert(value) if field.convert else value


def extract_fields(
    fields: Iterable[Field], table: Table, parent: Column
) -> dict[str, Column]:
    return {field.column: extract_field(field, table, parent) for field in fields}


def build_body_schema(feed: Feed) -> StructType:
    """Build the schema of a feed's response bodies from its declared fields."""
    items_type = build_array_type(field_types(feed.entry, feed.table))
    if feed.inner_list:
        items_type = build_array_type(
            {**field_types(feed.section, feed.table), feed.inner_list: items_type}
        )
    return build_struct_type(
        {**field_types(feed.envelope, feed.table), feed.name: items_type}
    )


def with_parsed_document(responses: DataFrame, schema: StructType) -> DataFrame:
    """Parse `body` into a `document` column, which is null unless the body is exactly one JSON object matching `schema`.

    `from_json` ignores trailing content after the first value. To detect it, the body is wrapped in an array and
    followed by a sentinel holding its hash. The parser only reaches the sentinel if the entire body is well formed.
    """
    body_hash = xxhash64("body")
    wrapped = concat(
        lit('{"parts":['),
        "body",
        lit(',{"_seal":'),
        body_hash.cast("string"),
        lit("}]}"),
    )
    part_schema = StructType([*schema, StructField("_seal", BIGINT)])
    parsed = from_json(
        wrapped,
        build_struct_type({"parts": ArrayType(part_schema), "malformed": TEXT}),
        _STRICT_JSON_OPTIONS,
    )
    is_well_formed = col("malformed").isNull() & (get("parts", 1)["_seal"] == body_hash)
    # The generator blocks predicate pushdown, which would otherwise duplicate the `from_json` call in each filter.
    parsed_df = responses.select("*", inline_outer(array(parsed)))
    return parsed_df.select(
        *responses.columns, when(is_well_formed, get("parts", 0)).alias("document")
    )
