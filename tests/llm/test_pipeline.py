import pytest
from pyspark.sql.functions import length

import corpus_pipeline
from propensity.sources.output import OutputFolder
from propensity.sources.tables import create_dataframe
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    assert_colliding_columns_preserved,
    make_documents_df,
    generate_text,
    with_colliding_columns,
)

PASSAGE = generate_text(200, 100)
ITEM = generate_text(201, 30)
CLEAN_DOCUMENTS = [(doc_id, generate_text(doc_id, 300)) for doc_id in range(100, 130)]
# Synthetic text, deliberately corrupted to be low quality.
SPAM_DOCUMENTS = [
    (doc_id, generate_text(doc_id, 300).replace(" ", "$$$ "))
    for doc_id in range(130, 150)
]
INJECTED_DOCUMENTS = [
    (150, CLEAN_DOCUMENTS[0][1]),
    (151, generate_text(151, 3000)),
    (152, generate_text(151, 3000) + "afterword"),
    (153, f"{generate_text(153, 200)}({PASSAGE})"),
    (154, f"[{PASSAGE}]{generate_text(154, 200)}"),
    (155, generate_text(155, 200) + ITEM),
]


def write_tables(spark, folder, rows):
    labels = [(doc_id, 1) for doc_id, _ in CLEAN_DOCUMENTS[:20]] + [
        (doc_id, 0) for doc_id, _ in SPAM_DOCUMENTS[:10]
    ]
    documents_df = make_documents_df(spark, rows).withColumn(
        "n_chars", length("text").cast("long")
    )
    tables = {
        "documents": with_colliding_columns(documents_df),
        "labels": create_dataframe(spark, labels, "doc_id long, quality int"),
        "benchmark": create_dataframe(spark, [(1, ITEM)], "item_id long, text string"),
    }
    for name, df in tables.items():
        df.write.parquet(f"{folder}/{name}.parquet")
    return tables["documents"].columns


@pytest.fixture(scope="module")
def finished(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("pipeline")
    columns = write_tables(
        spark,
        folder,
        CLEAN_DOCUMENTS + SPAM_DOCUMENTS + INJECTED_DOCUMENTS + EDGE_CASE_DOCUMENTS,
    )
    corpus_pipeline.run(spark, str(folder), f"{folder}/out")
    return folder, columns


def test_each_stage_removes_only_its_targeted_content(spark, finished):
    folder, columns = finished
    output = OutputFolder(spark, f"{folder}/out")
    stage_dfs = [output.read(name) for name, _ in corpus_pipeline.STAGES]
    remaining_ids = {
        doc_id for doc_id, _ in CLEAN_DOCUMENTS + SPAM_DOCUMENTS + INJECTED_DOCUMENTS
    }
    for stage_df, removed_ids in zip(
        stage_dfs, [dict(SPAM_DOCUMENTS), {150, 152}, (), {155}, ()], strict=True
    ):
        remaining_ids -= set(removed_ids)
        assert {
            row.doc_id
            for row in stage_df.filter("doc_id BETWEEN 100 AND 199").collect()
        } == remaining_ids
    for stage_df in stage_dfs[:-1]:
        assert stage_df.columns == columns
        assert_colliding_columns_preserved(stage_df)

    final_rows = stage_dfs[-2].collect()
    texts = {row.doc_id: row.text for row in final_rows}
    assert all(texts[doc_id] == text for doc_id, text in CLEAN_DOCUMENTS)
    assert (texts[153], texts[154]) == (
        f"{generate_text(153, 200)}()",
        f"[]{generate_text(154, 200)}",
    )
    assert all(row.n_chars == len(row.text) for row in final_rows)
    assert [row.text for row in final_rows if row.doc_id == 8] == [
        generate_text(8, 120)
    ]


def test_removes_repeated_passages_at_word_or_byte_threshold(spark):
    many_words = " ".join(f"a{number:02}" for number in range(51))
    too_short = " ".join(f"bbb{number:02}" for number in range(50))
    many_bytes = " ".join(f"{number:c>40}" for number in range(10))
    affected_rows = [
        (1, f"({many_words})"),
        (2, f"[{many_words}]"),
        (3, f"({many_bytes})"),
        (4, f"[{many_bytes}]"),
        (5, many_words),
    ]
    unchanged_rows = [
        (6, f"({too_short})"),
        (7, f"[{too_short}]"),
        (8, too_short),
        (9, None),
        (10, ""),
        *CLEAN_DOCUMENTS,
    ]
    result_df = corpus_pipeline.remove_repeated_passages(
        spark, make_documents_df(spark, affected_rows + unchanged_rows), ""
    )
    texts = {row.doc_id: row.text for row in result_df.collect()}
    assert texts == {1: "()", 2: "[]", 3: "()", 4: "[]", **dict(unchanged_rows)}


def test_rerun_reuses_completed_stages(spark, finished):
    folder, _ = finished
    paths_before = sorted((folder / "out").rglob("*"))
    assert corpus_pipeline.run(spark, str(folder), f"{folder}/out").count() > 0
    assert sorted((folder / "out").rglob("*")) == paths_before


def test_empty_input_produces_no_sequences(spark, tmp_path):
    write_tables(spark, tmp_path, [])
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
