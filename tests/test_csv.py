"""Tests for strict CSV loading. The malformed lines used here are synthetic."""

import csv
import io
from collections import Counter
from contextlib import nullcontext

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from propensity.__main__ import main
from propensity.campaign import EXPORT_HEADER
from propensity.operators import csv_lines
from propensity.plans import exports
from propensity.sources.csv_files import read_lines
from propensity.sources.output import OutputFolder
from propensity.sources.tables import create_dataframe
from propensity.streaming.calls import stream_csv_ingest
from tests.odd_tables import EDGE_CASE_LINES
from tests.support import (
    read_batches,
    collect_sorted_rows,
    count_input_records,
    write_csv_files,
)

LINES_SCHEMA = "line_id bigint, file_name string, line_no int, line_text string"


def make_lines_df(spark, texts):
    rows = [
        (line_no, "a.csv", line_no, text) for line_no, text in enumerate(texts, start=1)
    ]
    return create_dataframe(spark, rows, LINES_SCHEMA)


def test_ingest_parses_valid_lines_quarantines_malformed_and_is_idempotent(
    spark, tmp_path
):
    (tmp_path / "in").mkdir()
    text = "\r\n".join([EXPORT_HEADER, *EDGE_CASE_LINES])
    (tmp_path / "in" / "a b+c%.csv").write_bytes(text.encode())
    for _ in range(2):
        calls = exports.csv_ingest(spark, str(tmp_path / "in"), str(tmp_path / "out"))

    assert collect_sorted_rows(calls) == [
        (-(2**63), None, None, None, None, -(2**31), None, None, None, None),
        (1, "married", "primary", "no", "yes", 10, "cellular", 100, 1, "no"),
        (2, 'a, "b"', None, "no", "yes", 7, "\\", 0, None, '"'),
        (3, " x ", "\\N", "null", "back\\", 2**31 - 1, "#", None, None, None),
    ]
    lines = OutputFolder(spark, str(tmp_path / "out")).read("lines")
    numbered = enumerate(EDGE_CASE_LINES.items(), start=2)
    malformed = [
        ("a b+c%.csv", n, line) for n, (line, status) in numbered if status == "bad"
    ]
    assert collect_sorted_rows(exports.quarantine(lines)) == malformed


@settings(max_examples=5, deadline=None, derandomize=True)
@given(st.lists(st.tuples(*[st.text('a ,"\\é \x00', max_size=5)] * 3), min_size=40))
def test_csv_writer_output_round_trips(spark, records):
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator="\n").writerows(records)
    lines = make_lines_df(spark, buffer.getvalue().split("\n")[:-1])
    validated = csv_lines.validate_lines(lines, "a string, b string, c string").orderBy(
        "line_no"
    )
    actual = [
        tuple(row) for row in validated.select("verdict", "a", "b", "c").collect()
    ]
    assert actual == [
        ("good", *(text or None for text in record)) for record in records
    ]


def test_very_long_lines_are_validated_without_truncation(spark):
    long_field = '"' + 'x"",' * 100_000 + '"'
    lines = make_lines_df(spark, [f"1,{long_field}", '"a",' * 100_000])
    validated = (
        csv_lines.validate_lines(lines, "id int, note string")
        .orderBy("line_no")
        .collect()
    )
    assert [row.verdict for row in validated] == ["good", "bad"]
    assert validated[0].note == 'x",' * 100_000


def test_single_incompatible_value_widens_inferred_type(spark):
    header = 'small,"la.rge",real,text,blank'
    texts = [
        header,
        "+1,1,1,1,",
        '"-2",2147483648,.5e-3,1 ,""',
        header,
        "x,x",
        '"x,x,x,x,x',
    ]
    lines = make_lines_df(spark, texts)
    assert collect_sorted_rows(csv_lines.infer_schema(lines)) == [
        (1, "small", "int", 2),
        (2, "la.rge", "bigint", 2),
        (3, "real", "double", 2),
        (4, "text", "string", 2),
        (5, "blank", "string", 0),
    ]
    records = csv_lines.infer_table(lines).records
    assert records.columns == ["small", "la.rge", "real", "text", "blank"]
    assert collect_sorted_rows(records) == [
        (-2, 2**31, 0.0005, "1 ", None),
        (1, 1, 1.0, "1", None),
    ]


def test_inferred_rows_match_inferred_schema(spark, sample_dir):
    records = exports.csv_inferred_rows(spark, sample_dir)
    non_null_counts = [
        len(values) - values.null_count for values in records.toArrow().columns
    ]
    actual = [
        (name, dtype, count)
        for (name, dtype), count in zip(records.dtypes, non_null_counts)
    ]
    assert actual == [
        row[1:]
        for row in collect_sorted_rows(exports.csv_inferred_schema(spark, sample_dir))
    ]


def test_inferred_rows_require_header(spark, tmp_path):
    with pytest.raises(ValueError, match="header"):
        exports.csv_inferred_rows(spark, str(tmp_path))
    assert exports.csv_folder_intake(spark, str(tmp_path)).collect() == []


def test_line_numbers_are_consecutive_across_file_splits(spark, configure, tmp_path):
    files = {
        "long.csv": [f"line {n}" if n % 7 else "" for n in range(1, 500)],
        "short.csv": ["x"],
    }
    for name, texts in files.items():
        (tmp_path / name).write_text("\n".join(texts))
    configure("spark.sql.files.maxPartitionBytes", "1000")
    lines = read_lines(spark, str(tmp_path)).select("file_name", "line_no", "line_text")
    assert collect_sorted_rows(lines) == [
        (name, line_no, text)
        for name, texts in files.items()
        for line_no, text in enumerate(texts, start=1)
    ]


def test_profiling_and_cleaning_write_reports(spark, odd_dir, tmp_path):
    csv_dir = write_csv_files(odd_dir, tmp_path / "in")
    output = OutputFolder(spark, str(tmp_path / "out"))
    exports.profile_export(spark, csv_dir, output.path)
    clean = exports.clean_export(spark, csv_dir, output.path)

    calls = exports.select_parsed_calls(output.read("lines"))
    valid = spark.table("data")
    assert collect_sorted_rows(output.read("shape")) == [(calls.count(), 10)]
    assert [
        row[1:3] for row in collect_sorted_rows(output.read("schema"))
    ] == calls.dtypes
    assert output.read("preview").count() == 10
    assert output.read("duplicates").first()[:2] == (
        valid.count(),
        valid.distinct().count(),
    )
    assert output.read("row_loss").first()[:2] == (valid.count(), clean.count())
    row_counts = [
        output.read(name).count() for name in ("null_counts", "fences", "clean_summary")
    ]
    assert row_counts == [10, 3, 3]


def make_call_line(call_id):
    return f"{call_id},married,primary,no,yes,10,cellular,100,1,no"


def write_files(folder, files):
    for name, lines in files.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_text(
            "".join(f"{line}\n" for line in lines), encoding="utf-8"
        )
    return str(folder)


def test_batch_stream_and_audit_reconcile_on_every_line(spark, configure, tmp_path):
    files = {
        "export=2025/in/a.csv": [EXPORT_HEADER, *EDGE_CASE_LINES],
        "blank_first.csv": ["", make_call_line(10), make_call_line(11)],
        "no_header.csv": [make_call_line(12), make_call_line(13)],
    }
    csv_dir = write_files(tmp_path / "in", files)
    batch = OutputFolder(spark, str(tmp_path / "b"))
    configure("spark.sql.files.maxPartitionBytes", "300")
    calls = collect_sorted_rows(exports.csv_ingest(spark, csv_dir, batch.path))
    streamed = stream_csv_ingest(spark, csv_dir, str(tmp_path / "s"))
    quarantine = collect_sorted_rows(exports.quarantine(batch.read("lines")))
    assert [call[0] for call in calls[-4:]] == [3, 10, 11, 13]
    assert collect_sorted_rows(streamed.drop("file_name")) == calls
    assert (
        collect_sorted_rows(read_batches(spark, tmp_path / "s" / "quarantine"))
        == quarantine
    )

    status_counts = Counter(
        collect_sorted_rows(batch.read("lines").select("file_name", "verdict"))
    )
    audit = exports.csv_file_audit(spark, csv_dir).orderBy("file_name").collect()
    assert [(row.file_name, row.line_count) for row in audit] == [
        (name.rpartition("/")[2], len(lines)) for name, lines in files.items()
    ]
    for name, line_count, *counts, _ in audit:
        assert counts == [
            status_counts[name, status] for status in csv_lines.LINE_STATUSES
        ]
        assert sum(counts) == line_count
    assert audit[0].first_bad_line == quarantine[0][1]


def test_stream_reads_each_line_once_without_staging_a_copy(
    spark, monkeypatch, tmp_path
):
    lines = [EXPORT_HEADER, "broken", *map(make_call_line, range(2000))]
    csv_dir = write_files(tmp_path / "in", {"a.csv": lines})
    scratch_dir = tmp_path / "scratch"
    monkeypatch.setattr("propensity.runtime.shared_folder", lambda _: str(scratch_dir))
    records_read = count_input_records(
        spark, lambda: stream_csv_ingest(spark, csv_dir, str(tmp_path / "out"))
    )
    assert len(lines) <= records_read < 2 * len(lines)
    assert (
        sum(pq.read_metadata(file).num_rows for file in scratch_dir.rglob("*.parquet"))
        == 1
    )


@pytest.mark.parametrize("hardship", [None, "no_broadcast", "cache_lost"])
def test_stream_skips_first_lines_and_numbers_malformed_lines_in_edge_case_files(
    spark, configure, monkeypatch, tmp_path, hardship
):
    long_file_lines = [
        make_call_line(7) if line_no % 5 else make_call_line("")
        for line_no in range(1, 60)
    ]
    files = {
        "empty.csv": [],
        "header_only.csv": [EXPORT_HEADER],
        "long.csv": long_file_lines,
        "again/long.csv": ["broken", "  ", EXPORT_HEADER, "8,,,,,,,,,"],
    }
    configure("spark.sql.files.maxPartitionBytes", "500")
    configure("spark.sql.files.openCostInBytes", "0")
    if hardship == "no_broadcast":
        configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    if hardship == "cache_lost":
        monkeypatch.setattr("propensity.streaming.sinks.held", nullcontext)

    loaded = stream_csv_ingest(
        spark, write_files(tmp_path / "in", files), str(tmp_path / "out")
    )
    duplicate_row = (
        "long.csv",
        7,
        "married",
        "primary",
        "no",
        "yes",
        10,
        "cellular",
        100,
        1,
        "no",
    )
    assert Counter(collect_sorted_rows(loaded)) == {
        duplicate_row: 47,
        ("long.csv", 8, *[None] * 9): 1,
    }
    assert collect_sorted_rows(
        read_batches(spark, tmp_path / "out" / "quarantine")
    ) == [
        ("long.csv", 3, EXPORT_HEADER),
        *[("long.csv", line_no, make_call_line("")) for line_no in range(5, 60, 5)],
    ]


def test_preview_returns_first_rows_in_file_and_line_order(spark, tmp_path):
    ids_by_file = {
        "a.csv": range(7, 0, -1),
        "b.csv": range(500, 520),
        "c.csv": range(100, 400),
    }
    files = {
        name: [EXPORT_HEADER, "broken", *map(make_call_line, ids)]
        for name, ids in ids_by_file.items()
    }
    output = OutputFolder(spark, str(tmp_path / "out"))
    exports.profile_export(spark, write_files(tmp_path / "in", files), output.path)
    preview_ids = [row.call_id for row in output.read("preview").collect()]
    assert preview_ids == [7, 6, 5, 4, 3, 2, 1, 500, 501, 502]


@pytest.mark.parametrize(
    "job", ["csv_file_audit", "csv_inferred_schema", "csv_inferred_rows"]
)
def test_csv_and_table_inputs_produce_same_result(spark, odd_dir, tmp_path, job):
    main(
        [
            job,
            write_csv_files(odd_dir, tmp_path / "in"),
            "--output",
            str(tmp_path / "out"),
        ]
    )
    output = OutputFolder(spark, str(tmp_path / "out"))
    written = output.read("rows" if job == "csv_inferred_rows" else job)
    assert collect_sorted_rows(written) == collect_sorted_rows(
        getattr(exports, job)(spark, odd_dir)
    )


def test_intake_profiles_output_table_and_accounts_for_every_line(spark, tmp_path):
    header = "id,a b,ID,"
    files = {
        "b.csv": ["other,header", "3000000000,é,,", "\x1a"],
        "a.csv": [header, "1,z,2.5,", "  ", header, "1,z,2.5,", '-4,"",1e1,', "1,2"],
    }
    csv_dir = write_files(tmp_path / "in", files)
    output = OutputFolder(spark, str(tmp_path / "o"))
    for _ in range(2):
        report = exports.csv_folder_intake(spark, csv_dir, output.path)
    assert collect_sorted_rows(report) == [
        (1, "id", "bigint", 0, -4, 3e9, None, None, 4, 3, 3),
        (2, "a b", "string", 1, None, None, "z", "é", 4, 3, 3),
        (3, "ID", "double", 1, 2.5, 10, None, None, 4, 3, 3),
        (4, None, "string", 4, None, None, None, None, 4, 3, 3),
    ]
    assert output.read("rows").columns == ["id", "a b", "ID_3", "column_4"]
    rejects = [("a.csv", 4, header), ("a.csv", 7, "1,2"), ("b.csv", 3, "\x1a")]
    assert (
        output.read("rows").count(),
        collect_sorted_rows(output.read("rejects")),
    ) == (4, rejects)
