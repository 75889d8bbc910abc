"""Jobs that run the corpus operators on a folder of Parquet tables with production settings.

The tables are ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id, quality),
``benchmark`` (item_id, text) and ``pages`` (page_id, url, html). When an operator produces text,
ids or files, its job returns their digests, which are cheap to store and to compare between runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    crc32,
    length,
    lit,
    lower,
    lpad,
    sha2,
    size,
)

from propensity.llm import (
    decontamination,
    packing,
    quality,
    repeats,
    sharding,
    simhash,
    token_counts,
    token_files,
    url_filter,
    warc,
)
from propensity.llm.tables import utf8_bytes, total_span_length, read_table
from propensity.llm.tokenizing import tokenizer_path
from propensity.runtime import new_checkpoint_path
from propensity.sources.tables import create_dataframe

__all__ = [
    "archive_pages",
    "benchmark_overlap",
    "export_token_ids",
    "near_duplicates",
    "packing_plan",
    "quality_verdicts",
    "repeated_passages",
    "shard_placement",
    "unigram_token_counts",
    "url_verdicts",
]

URL_RULES = (
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
)
ID_TOKENIZER = "word_bpe_49k.json"
COUNT_TOKENIZER = "piece_bpe_32k.model"
PACKING_END_ID = 1
FILE_END_ID = 2
MIN_PASSAGE_WORDS = 51
SHARD_COUNT = 40
# Duplicate texts differ in their source, so excluding that column keeps them in the same shard.
SHARD_DIMENSIONS = ("lang", "n_chars")


def url_verdicts(
    spark: SparkSession, data_dir: str, listed: DataFrame | None = None
) -> DataFrame:
    """Allow or block each page using ``URL_RULES``, falling back to the ``listed`` URLs."""
    rules = create_dataframe(spark, URL_RULES, url_filter.RULE_SCHEMA)
    classified = url_filter.apply_url_rules(
        read_table(spark, data_dir, "pages"), rules, listed
    )
    return classified.select("page_id", "host", "path", "rule", "verdict")


def archive_pages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all pages to WARC archives, then read them back and summarize each record."""
    folder = output_dir or new_checkpoint_path(spark, "archives")
    warc.write_archives(read_table(spark, data_dir, "pages"), folder)
    records = warc.summarize_records(warc.read_chunks(spark, folder))
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def pack_documents(documents: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack documents into 2,048-token sequences and return pieces with token ids and checksums."""
    pieces = packing.pack(
        documents, tokenizer_path(ID_TOKENIZER, tokenizer_dir), PACKING_END_ID
    )
    return pieces.select(
        "doc_id",
        "start",
        "length",
        crc32("token_ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
        "token_ids",
    )


def packing_plan(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the position of each document piece in the training sequences."""
    return pack_documents(read_table(spark, data_dir, "documents"), tokenizer_dir).drop(
        "token_ids"
    )


def export_token_ids(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write all documents to token id files, then read them back and summarize each document."""
    folder = output_dir or new_checkpoint_path(spark, "tokens")
    documents = read_table(spark, data_dir, "documents")
    tokenizer_file = tokenizer_path(ID_TOKENIZER, tokenizer_dir)
    token_files.write_token_files(documents, folder, tokenizer_file, FILE_END_ID)
    return token_files.read_token_files(spark, folder).select(
        "doc_id", "start", "n_tokens", crc32("token_ids").alias("ids_crc32")
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a quality classifier on the labels and score every document."""
    documents = read_table(spark, data_dir, "documents")
    model = quality.fit_quality_model(documents, read_table(spark, data_dir, "labels"))
    return quality.score_quality(documents, model).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "quality_score",
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document after removing repeated passages of at least 400 bytes.

    ``n_passage_words`` counts the words in repeated passages of over 50 words, of any byte length.
    """
    documents = read_table(spark, data_dir, "documents")
    return repeats.mark_repeats(documents, min_words=MIN_PASSAGE_WORDS).select(
        "doc_id",
        length(utf8_bytes()).cast("long").alias("n_bytes"),
        total_span_length("spans").alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2(repeats.kept_bytes(), 256).alias("kept_sha256"),
        total_span_length("word_spans").alias("n_passage_words"),
    )


def shard_placement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a slot in one of 40 shards of nearly equal byte size.

    Shard boundaries depend on the data, so a row has no stable assignment when shards are added
    and ``grown_shard`` is null.
    """
    documents = read_table(spark, data_dir, "documents")
    tree = sharding.KdTree.fit(documents, SHARD_DIMENSIONS, shards=SHARD_COUNT)
    return tree.assign(documents).select(
        "doc_id",
        sharding.record_size(),
        crc32(utf8_bytes()).alias("text_crc32"),
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and the smallest id in its near-duplicate group."""
    groups = simhash.near_duplicate_groups(read_table(spark, data_dir, "documents"))
    return groups.withColumn("fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0"))


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words in each document that are covered by 10-grams from benchmark items."""
    documents = read_table(spark, data_dir, "documents")
    benchmark = read_table(spark, data_dir, "benchmark")
    return decontamination.mark_contamination(documents, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def unigram_token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count the tokens in each document, for token budgets by language and source."""
    model_file = tokenizer_path(COUNT_TOKENIZER, tokenizer_dir)
    counts = token_counts.count_tokens(
        read_table(spark, data_dir, "documents"), model_file
    )
    return counts.select("doc_id", "lang", "source", "n_tokens")
