"""Validation, schema inference and auditing for DataFrames of raw CSV lines in ``line_text``."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    element_at,
    explode,
    get,
    lit,
    size,
    transform,
    when,
)
from pyspark.sql.types import StructType

from propensity.functions import csv
from propensity.functions.columns import all_of, column, literal_array
from propensity.operators.reshape import aggregate_per_column
from propensity.sources.tables import create_dataframe

INFERRED_SCHEMA = (
    "column_no int, column_name string, type_name string, value_count bigint"
)
LINE_STATUSES = ("skipped", "bad", "good")


class InferredTable(NamedTuple):
    """Column metadata (``INFERRED_SCHEMA``), typed records, and every line with its ``verdict``."""

    columns: list[Row]
    records: DataFrame
    lines: DataFrame


def validate_lines(
    lines_df: DataFrame, schema: str, required: Sequence[str] = ()
) -> DataFrame:
    """Add the typed columns of ``schema`` and a ``verdict`` of ``good`` or ``bad``.

    A line is bad if it has malformed quoting, the wrong number of fields, an empty ``required``
    field, or a value that does not match its column's type. Values are not trimmed or repaired.
    Also supports streaming DataFrames.
    """
    fields = StructType.fromDDL(schema).fields
    split_df, raw_cols = _with_raw_fields(lines_df, len(fields))
    typed_df = split_df.withColumns(
        {
            field.name: csv.strict_cast(raw_col, field.dataType.simpleString())
            for field, raw_col in zip(fields, raw_cols)
        }
    )

    def is_valid_field(name: str, raw_col: Column) -> Column:
        is_parsed = column(name).isNotNull()
        return is_parsed if name in required else is_parsed | raw_col.isNull()

    names = [field.name for field in fields]
    is_valid = (size("_fields") == len(fields)) & all_of(
        map(is_valid_field, names, raw_cols)
    )
    status = when(is_valid, "good").otherwise("bad").alias("verdict")
    return typed_df.select(*lines_df.columns, *map(column, names), status)


def validate_files(
    lines_df: DataFrame, schema: str, required: Sequence[str] = ()
) -> DataFrame:
    """Run ``validate_lines``, marking headers (``line_no`` 1) and blank lines as ``skipped``."""
    status = when(_is_header_or_blank(), "skipped").otherwise(col("verdict"))
    return validate_lines(lines_df, schema, required).withColumn("verdict", status)


def audit_files(validated_df: DataFrame) -> DataFrame:
    """Return line counts by ``verdict`` and the first bad ``line_no`` for each ``file_name``."""
    status = col("verdict")
    return validated_df.groupBy("file_name").agg(
        count("*").alias("line_count"),
        *[count_if(status == name).alias(f"{name}_lines") for name in LINE_STATUSES],
        F.min(when(status == "bad", col("line_no")))
        .cast("int")
        .alias("first_bad_line"),
    )


def infer_schema(lines_df: DataFrame) -> DataFrame:
    """Infer the narrowest type for each column, taking column names from the first header.

    Values are not sampled, so a single mismatch widens the type. Repeated headers and lines whose
    field count differs from the header's are ignored.
    """
    header, names = _get_first_header(lines_df)
    if header is None:
        return create_dataframe(lines_df.sparkSession, [], INFERRED_SCHEMA)
    return _infer_column_types(_parse_records(lines_df, header, len(names)), names)


def infer_table(lines_df: DataFrame) -> InferredTable | None:
    """Parse lines with types inferred as in ``infer_schema``. Return None if there is no header.

    Each line is marked ``good`` (a record), ``skipped`` (as in ``validate_files``) or ``bad``.
    Empty or duplicate column names are suffixed with the column number.
    """
    header, names = _get_first_header(lines_df)
    if header is None:
        return None
    records_df = _parse_records(
        lines_df.filter(~_is_header_or_blank()), header, len(names)
    )
    columns = sorted(_infer_column_types(records_df, names).collect())
    typed_cols = {}
    for column_no, header_name, type_name, _ in columns:
        name = header_name or f"column_{column_no}"
        while name.lower() in typed_cols:
            name += f"_{column_no}"
        typed_cols[name.lower()] = column(str(column_no)).cast(type_name).alias(name)

    is_record = _is_record(header, csv.split_fields(col("line_text")), len(names))
    status = (
        when(_is_header_or_blank(), "skipped").when(is_record, "good").otherwise("bad")
    )
    return InferredTable(
        columns,
        records_df.select(*typed_cols.values()),
        lines_df.withColumn("verdict", status),
    )


def _is_header_or_blank() -> Column:
    return (col("line_no") == 1) | csv.is_blank(col("line_text"))


def _is_record(header: str, fields: Column, field_count: int) -> Column:
    return (
        (col("line_no") != 1)
        & (col("line_text") != header)
        & (size(fields) == field_count)
    )


def _infer_column_types(
    records_df: DataFrame, names: Sequence[str | None]
) -> DataFrame:
    def build_aggregates(col_name: str) -> dict[str, Column]:
        raw_col = column(col_name)
        return {
            "widest": F.max(csv.narrowest_type(raw_col)),
            "value_count": count(raw_col),
        }

    column_no = col("column_name").cast("int")
    type_name = get(literal_array(csv.INFERRED_TYPES, "string"), "widest")
    return aggregate_per_column(
        records_df, records_df.columns, build_aggregates
    ).select(
        column_no.alias("column_no"),
        element_at(literal_array(names, "string"), column_no).alias("column_name"),
        coalesce(type_name, lit("string")).alias("type_name"),
        "value_count",
    )


def _with_raw_fields(
    lines_df: DataFrame, field_count: int
) -> tuple[DataFrame, list[Column]]:
    """Add ``_fields`` and one string column per field; return the DataFrame and string columns."""
    # Wrap the fields in explode() so that pushed-down filters do not split the line again.
    fields = explode(array(csv.split_fields(col("line_text"))))
    raw_cols = {
        f"_text_{index}": csv.unescape_field(get("_fields", index))
        for index in range(field_count)
    }
    return lines_df.withColumn("_fields", fields).withColumns(raw_cols), [
        col(name) for name in raw_cols
    ]


def _get_first_header(lines_df: DataFrame) -> tuple[str | None, list[str | None]]:
    names = transform(csv.split_fields(col("line_text")), csv.unescape_field)
    header_row = (
        lines_df.filter(col("line_no") == 1)
        .orderBy("line_id")
        .select("line_text", names)
        .first()
    )
    return (
        (None, []) if header_row is None or header_row[1] is None else tuple(header_row)
    )


def _parse_records(lines_df: DataFrame, header: str, field_count: int) -> DataFrame:
    """Parse the data lines into string columns named by their 1-based position."""
    split_df, raw_cols = _with_raw_fields(lines_df, field_count)
    numbered_cols = [
        raw_col.alias(str(column_no))
        for column_no, raw_col in enumerate(raw_cols, start=1)
    ]
    return split_df.filter(_is_record(header, col("_fields"), field_count)).select(
        *numbered_cols
    )
