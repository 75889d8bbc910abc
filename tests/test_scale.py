"""Test query plan properties that matter at cluster scale but are invisible in small results."""

import re

import pytest
from pyspark.sql.functions import col, lit, rand, spark_partition_id, when

from propensity.operators.joins import join_skewed_lookup
from propensity.operators.ordered import RANGE_COLUMN, RangeBuckets
from propensity.operators.profile import duplicate_count
from propensity.operators.ranking import find_extremes
from propensity.plans import cleaning, features, profiling, score_log
from tests.support import collect_sorted_rows

RANKING_JOBS = [
    cleaning.iqr_fences,
    cleaning.monthly_fences,
    features.feature_shift,
    score_log.best_threshold,
    score_log.roc_auc,
    score_log.roc_curve,
    score_log.score_quartiles,
]


@pytest.fixture
def final_plan(configure, capsys):
    """Provide a function that runs a query and returns its final AQE physical plan."""
    configure("spark.sql.maxMetadataStringLength", "2000")

    def execute_and_explain(df):
        df.collect()
        df.explain()
        return capsys.readouterr().out.split("== Initial Plan ==")[0]

    return execute_and_explain


def get_largest_group_fraction(df, group_col):
    sizes = [size for _, size in df.groupBy(group_col).count().collect()]
    return max(sizes) / sum(sizes)


def test_outlier_removal_pushes_down_filters_and_prunes_columns(
    spark, sample_dir, final_plan
):
    plan = final_plan(cleaning.remove_outliers(spark, sample_dir))
    assert re.search(r"PushedFilters: .*LessThanOrEqual\(duration,\d+\)", plan)
    assert "agent_note" not in plan and "Exchange" not in plan


@pytest.mark.parametrize(
    "job",
    [
        cleaning.iqr_fences,
        profiling.category_distribution,
        profiling.summary_stats,
        score_log.roc_curve,
    ],
)
def test_totals_and_details_share_one_scan(spark, sample_dir, final_plan, job):
    assert final_plan(job(spark, sample_dir)).count("FileScan") == 1


@pytest.mark.parametrize("job", RANKING_JOBS)
def test_every_window_is_partitioned_or_ordered_by_range_bucket(
    spark, odd_dir, final_plan, job
):
    plan = final_plan(job(spark, odd_dir))
    windows = re.findall(r"windowspecdefinition\((.*?)specifiedwindowframe", plan)
    assert windows and all(RANGE_COLUMN in window for window in windows)
    assert not re.search("SinglePartition|Cartesian|NestedLoop", plan)


def test_duplicate_count_shuffles_by_single_column(spark, odd_dir, final_plan):
    plan = final_plan(profiling.duplicate_count(spark, odd_dir))
    shuffle_keys = re.findall(r"hashpartitioning\((.*), \d+\).*\n.*partial_sum", plan)
    assert [key.count("#") for key in shuffle_keys] == [1, 1]


def test_aqe_does_not_coalesce_duplicate_count_partitions(spark, configure, final_plan):
    configure("spark.sql.adaptive.coalescePartitions.parallelismFirst", "false")
    configure("spark.sql.adaptive.coalescePartitions.minPartitionSize", "1k")
    df = spark.range(20_000).selectExpr("string(id)", "int(id % 7) AS n")
    assert "AQEShuffleRead" not in final_plan(duplicate_count(df))


def test_top_n_limit_is_applied_before_shuffle(spark, odd_dir, final_plan):
    plan = final_plan(profiling.extreme_calls(spark, odd_dir))
    assert re.search(r"WindowGroupLimit .* 20, Partial", plan)


def test_top_n_is_complete_with_few_keys_and_many_duplicates(spark):
    df = spark.range(1000).select((col("id") % 2).alias("id"), lit(7).alias("v"))
    assert [
        row[1:4] for row in collect_sorted_rows(find_extremes(df, "id", ["v"], 3))
    ] == [
        (direction, key + 1, key)
        for direction in ("highest", "lowest")
        for key in (0, 1)
    ]


def test_range_buckets_stay_balanced_for_tightly_clustered_scores(spark):
    clustered_df = spark.range(20_000).select((0.5 + rand(1) * 1e-10).alias("score"))
    assert (
        get_largest_group_fraction(
            RangeBuckets.of(clustered_df, "score").assign(clustered_df), RANGE_COLUMN
        )
        < 0.06
    )


def test_skewed_lookup_spreads_hot_key_and_matches_regular_join(spark, configure):
    configure("spark.sql.adaptive.enabled", "false")
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    join_key = when(col("id") % 10 > 0, 3).when(col("id") > 0, col("id"))
    df = spark.range(8000, numPartitions=8).withColumn("key", join_key)
    lookup_df = spark.range(4000).select(
        col("id").alias("key"), (-col("id")).alias("found")
    )
    assert (
        get_largest_group_fraction(
            join_skewed_lookup(df, lookup_df, "key"), spark_partition_id()
        )
        < 0.5
    )
    for how in ("left", "left_anti"):
        assert collect_sorted_rows(
            join_skewed_lookup(df, lookup_df, "key", how)
        ) == collect_sorted_rows(df.join(lookup_df, "key", how))
