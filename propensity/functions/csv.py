"""Column expressions for strict CSV parsing.

Spark's built-in CSV parser repairs stray quotes and accepts non-ASCII digits. These expressions
reject such lines instead, so that a malformed export can be detected and resent.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    lit,
    regexp_extract_all,
    replace,
    split,
    trim,
    when,
)

# A field is either fully quoted, with inner quotes doubled, or contains no quotes or commas.
# Possessive quantifiers keep matching linear and avoid stack overflows on long lines.
FIELD = r'(?:"[^"]*+(?:""[^"]*+)*+"|[^,"]*+)'
WELL_QUOTED_LINE = rf"\A{FIELD}(?:,{FIELD})*+\z"
# Captures each field without its enclosing quotes. Expects a valid line with a comma appended.
FIELD_CONTENT = r'"?((?<=")[^"]*+(?:""[^"]*+)*+|[^,"]*+)"?,'

# Accepted format for each numeric type, narrowest type first.
WHOLE_NUMBER = r"\A[+-]?[0-9]++\z"
DECIMAL_NUMBER = r"\A[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z"
NUMERIC_PATTERNS = {
    "int": WHOLE_NUMBER,
    "bigint": WHOLE_NUMBER,
    "double": DECIMAL_NUMBER,
}
INFERRED_TYPES = (*NUMERIC_PATTERNS, "string")


def is_blank(line: Column) -> Column:
    """Return true if the line is empty or contains only spaces."""
    return trim(line) == ""


def split_fields(line: Column) -> Column:
    """Split a line into fields, leaving inner quotes escaped. Returns null on invalid quoting."""
    quoted_fields = regexp_extract_all(concat(line, lit(",")), lit(FIELD_CONTENT), 1)
    return when(~line.contains('"'), split(line, ",")).when(
        line.rlike(WELL_QUOTED_LINE), quoted_fields
    )


def unescape_field(field: Column) -> Column:
    """Unescape doubled quotes in a field from ``split_fields``. Empty fields become null."""
    return replace(when(field != "", field), lit('""'), lit('"'))


def strict_cast(text: Column, type_name: str) -> Column:
    """Cast the text to the given type, returning null if it is malformed or out of range."""
    value = text.try_cast(type_name)
    if type_name in NUMERIC_PATTERNS:
        return when(text.rlike(NUMERIC_PATTERNS[type_name]), value)
    return value


def narrowest_type(text: Column) -> Column:
    """Return the ``INFERRED_TYPES`` index of the narrowest matching type, or null on null input."""
    # Failed casts are slow, so check the 32-bit range on the 64-bit value.
    fits_int = text.try_cast("bigint").between(-(2**31), 2**31 - 1)
    index_of = INFERRED_TYPES.index
    integer_index = coalesce(
        index_of("bigint") - fits_int.cast("int"), lit(index_of("double"))
    )
    return (
        when(text.rlike(WHOLE_NUMBER), integer_index)
        .when(text.rlike(DECIMAL_NUMBER), index_of("double"))
        .when(text.isNotNull(), index_of("string"))
    )
