"""Detect benchmark contamination with a prefix-filtered set join, using only built-in functions.

Each window of a benchmark item is a set of word shingles with their offsets. A document span that
contains enough of them must contain one of the window's rarest shingles (its prefix); for full
containment, the prefix is just the rarest one. Shingles are therefore ranked by corpus frequency,
and only prefixes are joined to the documents. Each prefix match gives a candidate position for the
window. If the window fits within the document there, the words in that span are compared with the
item's, so hash collisions never affect the result.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    asc_nulls_first,
    ceil,
    coalesce,
    col,
    collect_set,
    explode,
    greatest,
    inline,
    isnotnull,
    isnull,
    least,
    lit,
    octet_length,
    regexp_count,
    regexp_extract_all,
    row_number,
    sequence,
    size,
    sort_array,
    struct,
    translate,
    xxhash64,
)

from propensity.functions.columns import literal_array
from propensity.llm.tables import (
    join_results,
    join_sparse_results,
    total_span_length,
    document_key,
    unused_column_name,
    prepare_build_side,
    merge_spans,
    split_by_bloom_filter,
    text_or_empty,
)
from propensity.runtime import materialize

WINDOW_WORDS = 10
SHINGLE_WORDS = 3
# ASCII letters and digits, plus all non-ASCII characters.
WORD = r"[a-zA-Z0-9\x{80}-\x{10FFFF}]+"


def mark_contamination(
    docs: DataFrame,
    benchmark_df: DataFrame,
    window_words: int = WINDOW_WORDS,
    min_containment: float = 1.0,
) -> DataFrame:
    """Add ``n_words``, ``spans``, ``n_hit`` (the word count in matched windows) and ``item_ids``.

    ``benchmark_df`` has the columns ``item_id`` and ``text``. Matching is case-insensitive for
    ASCII letters only. A window is ``window_words`` consecutive words of an item, or the whole item
    if it is shorter. It matches where at least ``min_containment`` of its shingles occur at their
    expected offsets; the default requires an exact match.

    ``item_ids`` holds distinct ids, sorted as strings. An item with a null id still matches but is
    not listed. Null and empty texts have no words, in both documents and benchmark items.
    """
    windows_df = _benchmark_windows(benchmark_df, window_words)
    matches_df = _find_window_matches(docs, windows_df, window_words, min_containment)
    item_ids_df = (
        matches_df.join(windows_df, "window")
        .groupBy("key")
        .agg(sort_array(collect_set("item_id")).alias("item_ids"))
    )
    marked_df = join_results(
        docs, document_key(), merge_spans(matches_df).join(item_ids_df, "key")
    )
    spans = coalesce("spans", array())
    return marked_df.withColumns(
        {
            "n_words": regexp_count(text_or_empty(), lit(WORD)).cast("long"),
            "spans": spans,
            "n_hit": total_span_length(spans),
            "item_ids": coalesce("item_ids", array()),
        }
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark_df: DataFrame,
    window_words: int = WINDOW_WORDS,
    min_containment: float = 1.0,
) -> DataFrame:
    """Drop documents that match any benchmark window, as defined by ``mark_contamination``."""
    matches_df = _find_window_matches(
        docs,
        _benchmark_windows(benchmark_df, window_words),
        window_words,
        min_containment,
    )
    flag_col = unused_column_name(docs, "is_hit")
    contaminated_df = (
        matches_df.select("key").distinct().withColumn(flag_col, lit(True))
    )
    return (
        join_sparse_results(docs, document_key(), contaminated_df)
        .filter(isnull(flag_col))
        .drop(flag_col)
    )


def _words() -> Column:
    lowercased = translate(
        text_or_empty(), string.ascii_uppercase, string.ascii_lowercase
    )
    return regexp_extract_all(lowercased, lit(WORD), 0).alias("words")


def _explode_start_positions(words_col: str, width: Column | int) -> Column:
    """Explode the 0-based start positions of ``width``-word n-grams; shorter input gives just 0."""
    return explode(sequence(lit(0), greatest(size(words_col) - width, lit(0))))


def _benchmark_windows(benchmark_df: DataFrame, window_words: int) -> DataFrame:
    """Return one row per ``item_id`` and distinct sliding ``window`` of its words."""
    return materialize(
        benchmark_df.select(col("item_id").cast("string").alias("item_id"), _words())
        .filter(size("words") > 0)
        .select("*", _explode_start_positions("words", window_words).alias("start"))
        .select(
            "item_id", F.slice("words", col("start") + 1, window_words).alias("window")
        )
        .distinct()
    )


def _shingle_width() -> Column:
    return least(size("window"), lit(SHINGLE_WORDS))


def _shingle_count() -> Column:
    return size("window") - _shingle_width() + 1


def _find_window_matches(
    docs: DataFrame, windows_df: DataFrame, window_words: int, min_containment: float
) -> DataFrame:
    """Return every ``window`` match with its document ``key``, ``start`` and ``end``."""
    if not 0 < min_containment <= 1:
        raise ValueError("The containment must be above 0 and at most 1")
    min_overlap = ceil(lit(min_containment).cast("decimal(10, 9)") * _shingle_count())
    windows_df = windows_df.select("window").distinct()
    widths = [
        width for [width] in windows_df.select(_shingle_width()).distinct().collect()
    ]
    texts_df = docs.select(document_key().alias("key"), "text")
    shingles_df = _document_shingles(texts_df, widths)

    start = col("position") - col("offset")
    is_long_enough = col("n_words") >= size("window")
    is_in_bounds = (start >= 0) & (start + size("window") <= col("n_words"))
    candidates_df = materialize(
        shingles_df.join(_prefixes(windows_df, shingles_df, min_overlap), "shingle")
        .filter(is_long_enough & is_in_bounds)
        .groupBy("key")
        .agg(collect_set(struct(start.alias("start"), "window")).alias("candidates"))
    )
    candidate_texts_df, _ = split_by_bloom_filter(texts_df, candidates_df, "key")
    return materialize(
        candidate_texts_df.join(candidates_df, "key")
        .select("key", "candidates", _words())
        .select("key", "words", inline("candidates"))
        .filter(_count_aligned_shingles(window_words) >= min_overlap)
        .select("key", "window", "start", (col("start") + size("window")).alias("end"))
    )


def _document_shingles(texts_df: DataFrame, widths: list[int]) -> DataFrame:
    """Return every hashed ``shingle`` of the given widths, with its ``position``."""
    shingle = xxhash64(F.slice("words", col("position") + 1, col("width")))
    return (
        texts_df.select("key", _words())
        .select("*", explode(literal_array(widths, "int")).alias("width"))
        .select("*", _explode_start_positions("words", col("width")).alias("position"))
        .select(
            "key", size("words").alias("n_words"), "position", shingle.alias("shingle")
        )
    )


def _prefixes(
    windows_df: DataFrame, corpus_df: DataFrame, min_overlap: Column
) -> DataFrame:
    """Return each window's k + 1 rarest shingles, where k is the number of mismatches allowed.

    Shingles absent from the corpus count towards the prefix length but are not returned.
    """
    shingle = xxhash64(F.slice("window", col("offset") + 1, SHINGLE_WORDS))
    shingles_df = windows_df.select(
        "window", _explode_start_positions("window", SHINGLE_WORDS).alias("offset")
    )
    shingles_df = shingles_df.withColumn("shingle", shingle)
    lookup_df = prepare_build_side(shingles_df.select("shingle").distinct(), lit(8))
    frequencies_df = (
        corpus_df.join(lookup_df, "shingle", "left_semi").groupBy("shingle").count()
    )

    rarest_first = Window.partitionBy("window").orderBy(
        asc_nulls_first("count"), "offset"
    )
    prefixes_df = (
        shingles_df.join(frequencies_df, "shingle", "left")
        .withColumn("rank", row_number().over(rarest_first))
        .filter(
            (col("rank") <= _shingle_count() - min_overlap + 1) & isnotnull("count")
        )
        .select("shingle", "offset", "window")
    )
    return prepare_build_side(
        prefixes_df, octet_length(array_join("window", "")) + 16 * size("window")
    )


def _count_aligned_shingles(window_words: int) -> Column:
    """Count the shingles of ``window`` that occur in ``words`` at their offset from ``start``."""

    def matches_at_offset(offset: int) -> Column:
        doc_shingle = F.slice("words", col("start") + offset + 1, _shingle_width())
        window_shingle = F.slice("window", offset + 1, SHINGLE_WORDS)
        return ((_shingle_count() > offset) & (doc_shingle == window_shingle)).cast(
            "int"
        )

    return sum(map(matches_at_offset, range(max(window_words - SHINGLE_WORDS, 0) + 1)))
