"""Column functions for lists that the warehouse stores as comma-separated strings."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    array_remove,
    array_size,
    coalesce,
    lit,
    split,
    trim,
)


def empty_if_null(text: Column) -> Column:
    return coalesce(text, lit(""))


def joined_names(people: Column) -> Column:
    """Join the `name` fields of an array of structs with ', '. Null names and null arrays become ''."""
    return empty_if_null(array_join(people["name"], ", ", null_replacement=""))


def split_on_commas(text: Column) -> Column:
    """Split a string on commas and trim surrounding spaces, keeping empty elements."""
    return split(trim(text), " *, *")


def occurrences(array: Column, value: str) -> Column:
    """Count the array elements equal to `value`."""
    return array_size(array) - array_size(array_remove(array, value))
