import hashlib
import math
from collections import Counter

import pytest
from pyspark.sql.functions import spark_partition_id

from propensity import FeatureSpec
from propensity.operators import sampling
from propensity.plans import training_data
from propensity.plans.training_data_sql import OVERSAMPLE
from propensity.sources.output import OutputFolder
from propensity.sources.tables import create_dataframe
from tests.support import to_pandas, collect_sorted_rows, run_duckdb

LABEL_ONLY_SPEC = FeatureSpec(key="id", categorical=(), numeric=(), outcome="y")


def make_labelled_df(spark, class_counts):
    return create_dataframe(
        spark, enumerate(Counter(class_counts).elements()), "id int, y string"
    )


@pytest.mark.parametrize(
    "before, after",
    [
        ({"no": 7, "yes": 2}, {"no": 7, "yes": 6}),
        ({"no": 2, "yes": 7}, {"no": 6, "yes": 7}),
        ({"no": 3, "yes": 3}, {"no": 3, "yes": 3}),
        ({"no": 3, "YES": 1, None: 1}, {"no": 3}),
        ({}, {}),
    ],
)
def test_minority_class_is_oversampled_by_integer_factor(spark, before, after):
    balanced_df = sampling.oversample(make_labelled_df(spark, before), LABEL_ONLY_SPEC)
    assert Counter(row.y for row in balanced_df.collect()) == after


def test_copies_of_very_rare_class_are_spread_across_partitions(spark):
    majority_count = 3 * sampling.COPIES_PER_CHUNK + 7
    balanced_df = sampling.oversample(
        make_labelled_df(spark, {"no": majority_count, "yes": 1}), LABEL_ONLY_SPEC
    )
    partition_counts = (
        balanced_df.where("y = 'yes'").groupBy(spark_partition_id()).count().collect()
    )
    assert balanced_df.columns == ["id", "y"]
    assert sum(count for _, count in partition_counts) == majority_count
    assert max(count for _, count in partition_counts) == sampling.COPIES_PER_CHUNK


def test_splits_and_folds_are_reproducible_without_spark(spark):
    def stable_hash(text):
        return int(hashlib.md5(text.encode()).hexdigest()[:8], 16)

    keys_df = spark.range(-100, 100).repartition(7)
    assigned_df = keys_df.select(
        "id", sampling.assign_split("id"), sampling.assign_fold("id")
    )
    for key, split, fold in assigned_df.collect():
        assert split == ("train" if stable_hash(f"42:{key}") % 10000 < 7000 else "test")
        assert fold == stable_hash(f"fold42:{key}") % 5


def test_written_train_and_test_sets_are_disjoint_and_match_reported_sizes(
    spark, odd_dir, tmp_path
):
    training_data.prepare_training_data(spark, odd_dir, str(tmp_path))
    output = OutputFolder(spark, str(tmp_path))
    train = to_pandas(output.read("training_set"))
    test = to_pandas(output.read("test_set"))
    assert set(train.call_id).isdisjoint(test.call_id)
    for stats in output.read("split_sizes").collect():
        split_pdf = train if stats.data_split == "train" else test
        assert (stats.set_rows, stats.rows_after) == (
            len(split_pdf),
            (split_pdf.y == stats.y).sum(),
        )


def test_split_after_oversampling_assigns_each_copy_independently(spark, sample_dir):
    calls = to_pandas(training_data.oversample_then_split(spark, sample_dir))
    expected_counts = to_pandas(
        run_duckdb(sample_dir, OVERSAMPLE)
    ).call_id.value_counts()
    assert dict(zip(calls.call_id, calls.total_rows)) == dict(expected_counts)
    assert (calls.train_rows + calls.test_rows == calls.total_rows).all()
    assert (calls.in_both == (calls.train_rows * calls.test_rows > 0)).all()
    total_rows = calls.total_rows.sum()
    assert abs(calls.train_rows.sum() / total_rows - 0.7) < 2.5 / math.sqrt(total_rows)
    for num_copies, group in calls.groupby("total_rows"):
        leakage_probability = 1 - 0.7**num_copies - 0.3**num_copies
        assert abs(group.in_both.mean() - leakage_probability) < 2.5 / math.sqrt(
            len(group)
        )


def test_split_is_independent_of_partition_count_and_row_order(spark, configure):
    df = make_labelled_df(spark, {"no": 60_000, "yes": 1})
    df = df.union(df.where("y = 'yes'"))
    results = []
    for num_partitions in (3, 7):
        configure("spark.sql.shuffle.partitions", str(num_partitions))
        split_df = sampling.oversample_then_split(
            df.repartition(num_partitions), LABEL_ONLY_SPEC
        )
        results.append(Counter(collect_sorted_rows(split_df)))
    assert results[0] == results[1] and results[0].total() == 120_000
    assert results[0][60_000, "yes", "train"] == pytest.approx(42_000, abs=400)


def test_oversampling_by_moderate_ratio_uses_one_scan_and_no_shuffle(
    spark, sample_dir, capsys
):
    training_data.oversample(spark, sample_dir).explain()
    plan = capsys.readouterr().out
    assert plan.count("FileScan") == 1
    assert "Exchange" not in plan


@pytest.mark.parametrize(
    "beyond", [-sampling.FIRST_CHUNK_SIZE, 0, 1, sampling.COPIES_PER_CHUNK + 1]
)
def test_replicate_returns_exact_counts_at_chunk_boundaries(spark, beyond):
    num_copies = sampling.FIRST_CHUNK_SIZE + beyond
    replicated_df = sampling.replicate(spark.range(2), num_copies)
    assert Counter(row.id for row in replicated_df.collect()) == Counter(
        {0: num_copies, 1: num_copies}
    )
