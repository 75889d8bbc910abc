import math

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when

from propensity.operators.profile import estimate_distinct_counts
from propensity.operators.quantiles import approx_column_quantiles, approx_quantiles
from propensity.operators.sketches import (
    PARTITION_BUCKETS,
    find_frequent_keys,
    sketch_weighted_values,
)

MANY_PARTITIONS = PARTITION_BUCKETS + 7


@pytest.mark.parametrize("stride", [1, 7919], ids=["sorted", "scattered"])
def test_quantiles_stay_within_rank_error_with_more_partitions_than_buckets(
    spark, stride
):
    size, rank_error = 200_000, 0.01
    rank = (col("id") * stride % size + 1).alias("rank")
    df = spark.range(size, numPartitions=MANY_PARTITIONS).select(
        lit(0).alias("group"), rank
    )
    actual = approx_quantiles(df, "rank", ["group"], 10, rank_error).first()
    assert (actual.value_count, actual.quantiles[0], actual.quantiles[-1]) == (
        size,
        1,
        size,
    )
    expected = [k * size / 10 for k in range(11)]
    assert actual.quantiles == pytest.approx(expected, abs=rank_error * size)


@pytest.mark.parametrize("size", [1, 8, 101])
def test_approx_quantiles_are_exact_for_small_inputs(spark, size):
    df = spark.range(1, size + 1, numPartitions=5).withColumn(
        "none", lit(None).cast("long")
    )
    actual = {
        row[0]: row[1:] for row in approx_column_quantiles(df, df.columns, 4).collect()
    }
    expected = [max(math.ceil(k * size / 4), 1) for k in range(5)]
    assert actual == {"id": (size, expected), "none": (0, [])}


def test_sketch_size_is_bounded_and_weights_sum_to_row_count(spark):
    sketch_df = sketch_weighted_values(
        spark.range(50_000, numPartitions=MANY_PARTITIONS), col("id"), [], 10
    )
    assert tuple(sketch_df.agg(count("*"), F.sum("weight")).first()) == (
        10 * PARTITION_BUCKETS,
        50_000,
    )


def test_sketching_preserves_column_pruning_pushdown_and_parallelism(
    spark, tmp_path, capsys
):
    spark.range(100).withColumn("other", lit("x")).write.parquet(str(tmp_path / "rows"))
    df = spark.read.parquet(str(tmp_path / "rows")).filter("id >= 5")
    approx_column_quantiles(df, ["id"], 4).explain("formatted")
    plan = capsys.readouterr().out
    assert "ReadSchema: struct<id:bigint>" in plan
    assert "GreaterThanOrEqual(id,5)" in plan
    assert "Coalesce" not in plan


def test_frequent_keys_are_found_regardless_of_partition_placement(spark):
    row_id = col("id")
    key = (
        when(row_id < 6000, -1).when(row_id % 3 == 0, -2).when(row_id % 3 == 1, row_id)
    )
    df = spark.range(40_000, numPartitions=MANY_PARTITIONS).select(key.alias("key"))
    assert sorted(find_frequent_keys(df, "key", 8)) == [-2, -1]
    assert find_frequent_keys(df.filter("key >= 0"), "key", 8) == []
    assert find_frequent_keys(df.filter("key IS NULL"), "key", 8) == []
    assert find_frequent_keys(df.filter("key < -2"), "key", 8) == []


def test_distinct_count_sketches_merge_across_partition_buckets(spark):
    df = spark.range(50_000, numPartitions=MANY_PARTITIONS).withColumn(
        "few", col("id") % 7
    )
    actual = {row[0]: row[1:] for row in estimate_distinct_counts(df).collect()}
    assert actual == {
        "id": (50_000, pytest.approx(50_000, rel=0.03)),
        "few": (50_000, 7),
    }
    assert {
        row[1:] for row in estimate_distinct_counts(df.filter("id < 0")).collect()
    } == {(0, 0)}
