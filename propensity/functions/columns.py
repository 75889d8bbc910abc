"""Helpers for referencing, combining and cleaning columns."""

from __future__ import annotations

import json
import operator
import zlib
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    crc32,
    from_json,
    get,
    isnan,
    lit,
    replace,
    try_element_at,
    when,
)
from pyspark.sql.types import DoubleType, FloatType


def column(name: str) -> Column:
    """Reference a top-level column, quoting its name since CSV headers often contain dots."""
    return col("`" + name.replace("`", "``") + "`")


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with AND. Returns true if there are none."""
    return reduce(operator.and_, conditions, lit(True))


def is_number(name: str) -> Column:
    """Return true where the column is neither null nor NaN. The result is never null."""
    value = column(name)
    return value.isNotNull() & ~isnan(value)


def nan_as_null(df: DataFrame, name: str) -> Column:
    """Replace NaN with null, since Spark sorts NaN above every number."""
    value = column(name)
    if isinstance(df.schema[name].dataType, (FloatType, DoubleType)):
        return when(~isnan(value), value)
    return value


def composite_key(names: Sequence[str]) -> Column:
    """Build a null-safe, collision-free key from the columns' string values."""

    def escape_column(name: str) -> Column:
        text = column(name).cast("string")
        for char in ("\\", ","):
            text = replace(text, lit(char), lit("\\" + char))
        return coalesce(text, lit("\\N"))

    return concat_ws(",", *map(escape_column, names))


def literal_array(values: Sequence, element_type: str) -> Column:
    """Build an array literal that takes a single query plan node regardless of its length."""
    return from_json(lit(json.dumps(list(values))), f"array<{element_type}>")


def position_in(value: Column, categories: Sequence[str]) -> Column:
    """Return the 1-based index of the value in ``categories``, or 0 if it is absent or null.

    Spark scans arrays and maps linearly, so the categories are embedded in the plan as a hash
    table (an array of small maps) for constant-time lookups.
    """
    buckets = [{} for _ in range(2 * len(categories) + 1)]
    for position, category in enumerate(categories, start=1):
        buckets[zlib.crc32(category.encode()) % len(buckets)][category] = position
    text = value.cast("string")
    bucket_index = (crc32(text.cast("binary")) % len(buckets)).cast("int")
    bucket = get(literal_array(buckets, "map<string, int>"), bucket_index)
    return coalesce(try_element_at(bucket, text), lit(0))


def one_hot(value: Column, categories: Sequence[str]) -> Column:
    """One-hot encode the value as an array with 1.0 at its category index and 0.0 elsewhere."""
    size = len(categories)
    template = literal_array([0.0] * (size - 1) + [1.0] + [0.0] * size, "double")
    return F.slice(template, size + 1 - position_in(value, categories), size)
