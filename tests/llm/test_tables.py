"""Test that documents with no matches are not shuffled, even with automatic broadcast joins disabled."""

from collections import Counter

import pytest
from pyspark.sql.functions import lit, spark_partition_id

from propensity.llm.decontamination import drop_contaminated
from propensity.llm.repeats import remove_repeats
from propensity.runtime import materialize
from propensity.sources.tables import create_dataframe
from tests.llm.corpus import collect_multiset, make_documents_df, generate_text

PASSAGE = generate_text(1000, 150)
CLEAN_DOCUMENTS = [(doc_id, generate_text(doc_id, 100)) for doc_id in range(200)]


def drop_benchmark_leaks(table):
    benchmark_df = create_dataframe(
        table.sparkSession, [(1, PASSAGE)], "item_id long, text string"
    )
    return drop_contaminated(table, benchmark_df)


@pytest.mark.parametrize("step", [remove_repeats, drop_benchmark_leaks])
def test_unmatched_documents_are_not_shuffled(spark, configure, step):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    colliding_columns = {
        name: lit(0) for name in ("_word", "_bits", "_hash", "_is_hit")
    }
    documents_df = make_documents_df(
        spark, [*CLEAN_DOCUMENTS, (200, PASSAGE), (None, PASSAGE)]
    ).withColumns(colliding_columns)
    result_df = step(materialize(documents_df.coalesce(1)))
    rows_with_partition_id = result_df.withColumn(
        "task", spark_partition_id()
    ).collect()
    assert result_df.columns == documents_df.columns
    assert collect_multiset(result_df.select("doc_id", "text")) == Counter(
        CLEAN_DOCUMENTS
    )
    assert len({row.task for row in rows_with_partition_id}) == 1
