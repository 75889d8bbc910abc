import gzip
import hashlib
from collections import Counter, defaultdict

import pytest

from propensity.llm import jobs, jobs_sql
from propensity.llm.warc import read_chunks, summarize_records, write_archives
from propensity.sources.tables import create_dataframe
from tests.llm.corpus import collect_multiset, generate_text, with_colliding_columns
from tests.support import assert_same_table, run_duckdb

PAGE_SCHEMA = "page_id long, url string, html string"
SHARED = "é" * 500
LONG = generate_text(1, 20_000)
# Synthetic pages, including a URL and a payload that attempt WARC header and record injection.
PAGES = [
    (1, "http://a.example/", SHARED),
    (9, "http://a.example/é b", SHARED),
    (4, None, SHARED),
    (None, "http://a.example/", SHARED),
    (5, "http://b.example/", "x" * 999),
    (6, "http://b.example/", "x" * 999),
    (7, "http://c.example/\r\nWARC-Type: revisit", None),
    (8, "", ""),
    (10, "http://d.example/", "\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n"),
    (11, "http://e.example/", LONG),
    (11, "http://e.example/", LONG),
    (12, "http://f.example/", "y" * 2048),
]


@pytest.fixture(scope="module")
def archives(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("archives") / "with space"
    pages_df = with_colliding_columns(
        create_dataframe(spark, PAGES, PAGE_SCHEMA)
    ).coalesce(2)
    manifest_df = write_archives(
        pages_df, str(folder), chunk_bytes=1024, max_file_bytes=1000
    )
    assert manifest_df.count() > 2 and manifest_df.groupBy().sum().first()[0] == len(
        PAGES
    )
    return folder


def test_records_round_trip_with_revisits_resolved(spark, archives):
    def build_expected_record(page_id, _, html):
        payload = (html or "").encode()
        is_revisit = html == SHARED and page_id != 9
        type_fields = ("revisit", 9, None) if is_revisit else ("response", None, True)
        return page_id, len(payload), hashlib.sha1(payload).hexdigest(), *type_fields

    records_df = summarize_records(read_chunks(spark, str(archives)))
    columns = [
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "is_intact",
    ]
    assert collect_multiset(records_df.select(*columns)) == Counter(
        build_expected_record(*page) for page in PAGES
    )


def test_chunks_respect_size_limit_and_include_running_digest(spark, archives):
    payloads = defaultdict(bytes)
    for chunk in (
        read_chunks(spark, str(archives), 512).distinct().sort("chunk_no").collect()
    ):
        payloads[chunk.page_id] += chunk.data
        assert len(chunk.data) <= 512 and chunk.bytes_so_far == len(
            payloads[chunk.page_id]
        )
        assert chunk.sha1_so_far == hashlib.sha1(payloads[chunk.page_id]).hexdigest()
    assert (payloads[11], payloads[9], payloads[1]) == (
        LONG.encode(),
        SHARED.encode(),
        b"",
    )


def test_files_conform_to_warc_format(archives):
    record_type_counts = Counter()
    for path in archives.iterdir():
        remaining = gzip.decompress(path.read_bytes())
        while remaining:
            header, _, remaining = remaining.partition(b"\r\n\r\n")
            version, *lines = header.decode("ascii").split("\r\n")
            fields = dict(line.split(": ", 1) for line in lines)
            length = int(fields["Content-Length"])
            assert (
                version == "WARC/1.1" and remaining[length : length + 4] == b"\r\n\r\n"
            )
            assert {"WARC-Record-ID", "WARC-Date", "WARC-Target-URI"} <= set(fields)
            record_type_counts[fields["WARC-Type"]] += 1
            remaining = remaining[length + 4 :]
    assert record_type_counts == {"response": 9, "revisit": 3}


def test_reads_third_party_files_and_detects_corruption(spark, tmp_path):
    # Synthetic records: one with a folded header field and one with a deliberately wrong digest.
    warcinfo_record = b"WARC/1.0\r\nwarc-type: warcinfo\r\nX: a\r\n b\r\nContent-Length: 2\r\n\r\nhi\r\n\r\n"
    bad_digest_record = (
        b"WARC/1.0\r\nWARC-Type: response\r\nWARC-Payload-Digest: sha1:AAAA\r\n"
    )
    bad_digest_record += b"Content-Length: 3\r\n\r\nabc\r\n\r\n"
    (tmp_path / "plain.warc").write_bytes(warcinfo_record + bad_digest_record)
    chunks_df = read_chunks(spark, str(tmp_path)).select(
        "record_type", "data", "is_intact"
    )
    assert collect_multiset(chunks_df) == Counter(
        [("warcinfo", b"hi", None), ("response", b"abc", False)]
    )

    (tmp_path / "short.warc").write_bytes(bad_digest_record[:-6])
    with pytest.raises(Exception, match="short.warc is not a sound WARC file"):
        read_chunks(spark, str(tmp_path)).collect()


def test_rejects_non_empty_output_directory(spark, archives):
    with pytest.raises(FileExistsError):
        write_archives(create_dataframe(spark, PAGES, PAGE_SCHEMA), str(archives))


def test_empty_input_produces_no_records(spark, tmp_path):
    write_archives(create_dataframe(spark, [], PAGE_SCHEMA), str(tmp_path))
    assert summarize_records(read_chunks(spark, str(tmp_path))).count() == 0


def test_job_matches_reference_sql(spark, sample_dir):
    expected = run_duckdb(sample_dir, jobs_sql.ARCHIVED_PAGES)
    assert_same_table(jobs.archive_pages(spark, sample_dir), expected)
