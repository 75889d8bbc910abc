import math

import pytest
from pyspark.sql.functions import col, floor, lpad

from propensity.llm import jobs
from propensity.llm.sharding import KdTree, record_size, write_shards
from propensity.sources.tables import create_dataframe
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    assert_colliding_columns_preserved,
    collect_multiset,
    with_colliding_columns,
)

SCHEMA = "doc_id long, text string, source string, score double"


def assert_contiguous_slots(assigned_pdf):
    for _, slots in assigned_pdf.groupby("shard").slot:
        assert sorted(slots) == list(range(len(slots)))


def test_splits_grid_into_quadrants_to_meet_target_size(spark, tmp_path):
    x = col("id") % 20
    y = floor(col("id") / 20) * 1000
    text = lpad(col("id").cast("string"), 4, "0")
    grid_df = spark.range(400).select("id", text, x, y).toDF("doc_id", "text", "x", "y")
    tree = KdTree.fit(grid_df, ["x", "y"], target_bytes=2000)
    assert tree == KdTree.fit(grid_df.repartition(3), ["x", "y"], shards=4)

    write_shards(tree.assign(grid_df), str(tmp_path / "shards"))
    assigned_pdf = spark.read.parquet(str(tmp_path / "shards")).toPandas()
    assert len(assigned_pdf) == 400
    assert (
        assigned_pdf.shard == 2 * (assigned_pdf.x >= 10) + (assigned_pdf.y >= 10_000)
    ).all()
    assert (assigned_pdf.groupby("shard").doc_id.rank() - 1 == assigned_pdf.slot).all()


def test_balances_shards_with_skewed_source_and_text(spark):
    rows = [(n, "copy" * 10, "hot", 1.0) for n in range(1000)]
    rows += [
        (n, str(n) * (n % 20), "hot" if n % 2 else f"s{n % 7}", n)
        for n in range(1000, 3000)
    ]
    df = create_dataframe(spark, rows, SCHEMA)
    tree = KdTree.fit(df, ["source", "score"], shards=7)
    assigned_pdf = tree.assign(df).select("shard", "slot", record_size()).toPandas()
    shard_sizes = assigned_pdf.groupby("shard")["size"].sum()
    assert (
        len(shard_sizes) == 7
        and shard_sizes.max() - shard_sizes.min() <= 2 * assigned_pdf["size"].max()
    )
    assert_contiguous_slots(assigned_pdf)


def test_assigns_all_edge_case_rows_to_shards(spark):
    scores = [None, math.nan, math.inf, -1.5]
    rows = [
        (*row, row[1] and row[1][:1], scores[(row[0] or 0) % 4])
        for row in EDGE_CASE_DOCUMENTS
    ]
    df = with_colliding_columns(create_dataframe(spark, rows, SCHEMA))
    assigned_df = KdTree.fit(df, ["source", "score", "odd.name"], shards=3).assign(df)
    assert collect_multiset(assigned_df.select("doc_id", "text")) == collect_multiset(
        df.select("doc_id", "text")
    )
    assert_colliding_columns_preserved(assigned_df, replaced=["Shard", "slot"])
    assigned_pdf = assigned_df.select("doc_id", "shard", "slot").toPandas()
    assert (
        assigned_pdf.shard.between(0, 2).all()
        and assigned_pdf[assigned_pdf.doc_id == 8].shard.nunique() == 1
    )
    assert_contiguous_slots(assigned_pdf)


@pytest.mark.parametrize("rows", [[], [(1, None, None, None)]])
def test_fewer_rows_than_shards(spark, rows):
    df = create_dataframe(spark, rows, SCHEMA)
    assigned_rows = KdTree.fit(df, ["source"], shards=3).assign(df).collect()
    assert [row.slot for row in assigned_rows] == [0] * len(rows)


def test_job_balances_shard_sizes_and_colocates_duplicates(spark, sample_dir):
    assigned_pdf = jobs.shard_placement(spark, sample_dir).toPandas()
    shard_sizes = assigned_pdf.groupby("shard")["size"].sum()
    max_record_size = assigned_pdf["size"].max()
    assert list(shard_sizes.index) == list(range(40))
    assert (shard_sizes - shard_sizes.mean()).abs().max() < max_record_size
    duplicate_groups = assigned_pdf.groupby("text_crc32").agg(
        {"shard": "nunique", "size": "sum"}
    )
    assert (
        duplicate_groups[duplicate_groups["size"] <= max_record_size].shard == 1
    ).all()
    assert_contiguous_slots(assigned_pdf)
