from collections import Counter

import pytest
from pyspark.ml import Pipeline
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import SparseVector

from propensity.campaign import read_table
from propensity.functions.columns import literal_array, position_in
from propensity.operators.encoding import (
    Encoding,
    category_index,
    with_category_indexes,
)
from propensity.plans import features
from propensity.sources.output import OutputFolder
from propensity.sources.tables import create_dataframe
from tests import brute_force
from tests.support import collect_sorted_rows


def test_vectors_match_mllib_pipeline(spark):
    rows = [(a, b, n) for n, (a, b) in enumerate(zip("bbaac", "xyyyx"))]
    df = create_dataframe(spark, rows, "a string, b string, n int")
    encoding = Encoding.from_counts(
        {"a": Counter("bbaac"), "b": Counter("xyyyx")}, ["n"]
    )
    stages = [
        StringIndexer(inputCols=["a", "b"], outputCols=["a_code", "b_code"]),
        OneHotEncoder(
            inputCols=["a_code", "b_code"], outputCols=["a_block", "b_block"]
        ),
        VectorAssembler(inputCols=["a_block", "b_block", "n"], outputCol="vector"),
    ]
    indexed = with_category_indexes(df, category_index(df, ["a", "b"]), ["a", "b"])
    encoded = encoding.encode(Pipeline(stages=stages).fit(df).transform(indexed))
    for row in encoding.layout.with_vector(encoded, "own").collect():
        assert row.own == row.vector
    assert encoding.categories == {"a": ["a", "b", "c"], "b": ["y", "x"]}
    for row in encoded.withColumn("vector", vector_to_array("vector")).collect():
        assert (row.features, row.a_index, row.b_index) == (
            row.vector,
            row.a_code,
            row.b_code,
        )


def test_encodes_edge_case_categories_and_drops_unseen_ones(spark):
    encoding = Encoding({"only": ["x"], "odd": ["", "it's ${x}\\", "last"]}, ["n"])
    rows = [
        ("x", category, 5) for category in ("", "it's ${x}\\", "last", "new", None)
    ] + [("x", "", None)]
    encoded = encoding.encode(
        create_dataframe(spark, rows, "only string, odd string, n int")
    )
    dot_product = encoding.layout.dot(literal_array([10.0, 20.0, 0.5], "double"))
    assert encoding.layout.slots == [("odd", ""), ("odd", "it's ${x}\\"), ("n", None)]
    assert collect_sorted_rows(encoded.select("features", dot_product)) == [
        ([0.0, 0.0, 5.0], 2.5),
        ([0.0, 1.0, 5.0], 22.5),
        ([1.0, 0.0, 5.0], 12.5),
    ]


def test_encode_features_saves_encoding_and_reports_excluded_rows(
    spark, odd_dir, tmp_path
):
    encoded = features.encode_features(spark, odd_dir, str(tmp_path))
    output = OutputFolder(spark, str(tmp_path))
    train, test = brute_force.load_train_test_sets(odd_dir)
    unseen = test.drop(brute_force.ReferenceEncoder(train).known(test).index)
    assert len(unseen) > 0
    assert [row[0] for row in collect_sorted_rows(output.read("set_aside"))] == sorted(
        unseen.call_id
    )

    saved_encoding = Encoding.load(spark, output.location("encoding"))
    encoded_open_calls = saved_encoding.encode(read_table(spark, odd_dir, "open_calls"))
    assert len(encoded_open_calls.first().features) == len(encoded.first().features)


def test_high_cardinality_column_is_indexed_and_encoded_as_sparse_vectors(spark):
    categories = [f"é{number}" for number in range(1000)]
    df = create_dataframe(
        spark, [(value, 5) for value in [*categories, "new"]], "c string, n int"
    )
    encoded = Encoding({"c": categories}, ["n"]).layout.with_vector(df, "vector")
    positions, vectors = zip(
        *encoded.select(position_in(encoded.c, categories), "vector").collect()
    )
    assert positions == (*range(1, 1001), 0)
    assert all(isinstance(vector, SparseVector) for vector in vectors)
    assert [list(v.indices) for v in vectors] == [
        [slot, 999] for slot in range(999)
    ] + [[999]] * 2


@pytest.mark.parametrize("job", [features.string_index, features.unseen_categories])
def test_non_training_jobs_have_no_cardinality_limit(spark, odd_dir, monkeypatch, job):
    monkeypatch.setattr("propensity.models.dataset.MAX_TALLY_ROWS", 1)
    assert not job(spark, odd_dir).isEmpty()
