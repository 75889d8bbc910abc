"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a Spark session, the previous stage's output, and the input table directory. All
but the last preserve the input columns, regardless of their names or null values. Every stage
processes texts without truncation, treats rows with null ids like any other row, and returns an
empty result for empty input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from propensity.llm import decontamination, jobs, quality, repeats, simhash
from propensity.llm.tables import read_table
from propensity.sources.output import OutputFolder

MIN_PASSAGE_WORDS = 51


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the base rules or by a tree model trained on the labels.

    Null and empty texts fail the minimum word count. Duplicate rows are all kept or all dropped.
    """
    model = quality.fit_quality_model(docs, read_table(spark, sf_dir, "labels"))
    return quality.drop_low_quality(docs, model)


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each cluster of near-duplicates.

    Duplicate rows are reduced to one. Null and empty texts form a single cluster.
    """
    return simhash.drop_near_duplicates(docs)


def remove_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove repeated passages of at least 400 bytes or over 50 words, and recompute ``n_chars``.

    Documents with no text left are dropped, including duplicate rows that meet the threshold.
    Shorter texts, including null and empty ones, are unchanged.
    """
    trimmed_df = repeats.remove_repeats(docs, min_words=MIN_PASSAGE_WORDS)
    return trimmed_df.withColumn("n_chars", length("text").cast("long"))


def decontaminate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain ten consecutive words of a benchmark item.

    Null and empty texts are kept. Duplicate rows are all kept or all dropped.
    """
    return decontamination.drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark")
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize documents, pack them into 2,048-token sequences, and return the sequence segments.

    A null or empty text becomes a single end token. Duplicate rows are all packed.
    """
    return jobs.pack_documents(docs)


STAGES = [
    ("quality_rules", filter_by_quality),
    ("simhash_near_dedup", deduplicate_documents),
    ("suffix_array_dedup", remove_repeated_passages),
    ("benchmark_decontamination", decontaminate_documents),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run the stages on ``documents``, writing each result as Parquet for the next stage to read.

    Rerunning with the same ``output_dir`` resumes after the last completed stage.
    """
    output = OutputFolder(spark, output_dir, resume=True)
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        if not output.is_finished(name):
            output.publish(name, stage(spark, docs, sf_dir))
        docs = output.read(name)
    return docs
