"""Exact substring deduplication: find and remove long passages that repeat in a corpus.

A whole corpus is too large to index in one task, and indexing it in partitions would require an
all-pairs search between them. Instead, texts are split into segments by anchor (see ``anchors``),
so all occurrences of a window share an anchor. A segment with a unique anchor has no repeats, and
its bytes are never shuffled. The rest are grouped by anchor in a run-length index, whose matching
statistics identify the long matches. Hashes are used only for partitioning; matches compare bytes.

An anchor with more segments than one index can hold is a hot key. Its segments are counted and
deduplicated, and the distinct ones are split again using longer, more selective anchors. In the
worst case this terminates when the anchor is the whole window.

Passages with a minimum word count, regardless of byte length, are found by running the same search
on texts with each word replaced by a fixed-length hash.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial, reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    floor,
    inline,
    isnotnull,
    length,
    lit,
    struct,
    substring,
    transform,
    when,
)

from propensity.llm.anchors import split_into_segments
from propensity.llm.batches import (
    byte_lengths,
    flat_bytes,
    group_bounds,
    lengths_to_offsets,
    chunk_bounds,
    iter_chunks,
    rebatch_by_group,
)
from propensity.llm.run_length_index import MAX_SYMBOLS, RunLengthIndex
from propensity.llm.tables import (
    arrow_function,
    join_sparse_results,
    utf8_bytes,
    document_key,
    unused_column_name,
    map_batches,
    merge_spans,
    checkpoint_and_release_shuffles,
    split_by_bloom_filter,
)
from propensity.runtime import materialize

MIN_BYTES = 400
# Three letters and a space.
SHORT_WORD_BYTES = 4
WORD_CODE_BYTES = 6
ENCODE_BATCH_BYTES = 1 << 22
NARROWING = 8
SEGMENTS_PER_BATCH = 1 << 17
INDEX_BYTES = 1 << 20
COLLECTION_BYTES = 1 << 16
LOCATION_SCHEMA = "key struct<doc_id: long, text_hash: long>, start int"

Recode = Callable[[pa.Array], pa.Array]


def mark_repeats(
    documents: DataFrame,
    min_bytes: int = MIN_BYTES,
    max_index_bytes: int = MAX_SYMBOLS,
    min_words: int | None = None,
) -> DataFrame:
    """Add ``spans``: the maximal UTF-8 byte ranges covered by repeated passages.

    A byte is covered if it is in a substring of ``min_bytes`` that also occurs at another position,
    in the same text or another. All occurrences are marked, including overlapping ones, and matches
    never cross document boundaries. A span has a ``start`` and an exclusive ``end``. Null and short
    texts have no spans; duplicate rows count as repeats. ``max_index_bytes`` bounds task memory and
    does not affect the result.

    If ``min_words`` is set, also add ``word_spans``: the equivalent for passages of that many words,
    as word offsets. Words are split on ASCII whitespace and compared by 48-bit hashes.
    """
    spans = _repeated_spans(documents, min_bytes, max_index_bytes)
    if min_words is not None:
        spans = spans.join(
            _repeated_word_spans(documents, min_words, max_index_bytes), "key", "full"
        )
    marked = join_sparse_results(documents, document_key(), spans)
    return marked.withColumns(
        {name: coalesce(name, array()) for name in spans.columns[1:]}
    )


def kept_bytes() -> Column:
    """Return a column that concatenates the bytes outside the spans added by ``mark_repeats``."""

    @arrow_function("binary")
    def remove_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
        return pa.array(map(b"".join, _slices_outside_spans(texts, spans)), pa.binary())

    return remove_spans(utf8_bytes(), "spans")


def remove_repeats(
    documents: DataFrame, min_bytes: int = MIN_BYTES, min_words: int | None = None
) -> DataFrame:
    """Remove the spans ``mark_repeats`` finds from ``text``, and drop rows that become empty.

    If ``min_words`` is set, the search includes matches as short as that many three-letter words. A
    span is then removed only if it has at least ``min_bytes`` bytes or overlaps ``min_words`` words.

    A character split by a span boundary is removed entirely. Rows without repeats are unchanged,
    including those with null or empty text.
    """
    window = (
        min_bytes
        if min_words is None
        else min(min_bytes, SHORT_WORD_BYTES * min_words - 1)
    )

    def is_long(passage: bytes) -> bool:
        return len(passage) >= min_bytes or len(passage.split()) >= min_words

    @arrow_function("string")
    def remove_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
        remaining = _slices_outside_spans(texts, spans, is_long)
        joined = (
            "".join(part.decode(errors="ignore") for part in parts)
            for parts in remaining
        )
        return pa.array(joined, pa.string())

    spans_col = unused_column_name(documents, "spans")
    spans = _repeated_spans(documents, window, MAX_SYMBOLS).withColumnRenamed(
        "spans", spans_col
    )
    has_spans = isnotnull(spans_col)
    # Mark the UDF nondeterministic so Spark does not evaluate it a second time for the filter.
    cleaned = remove_spans.asNondeterministic()(
        when(has_spans, utf8_bytes()).otherwise(b""), spans_col
    )
    return (
        join_sparse_results(documents, document_key(), spans)
        .withColumn("text", when(has_spans, cleaned).otherwise(col("text")))
        .filter(~has_spans | (col("text") != ""))
        .drop(spans_col)
    )


def _repeated_word_spans(
    documents: DataFrame, min_words: int, max_index_bytes: int
) -> DataFrame:
    def to_word_span(span: Column) -> Column:
        start = ceil(span.start / WORD_CODE_BYTES)
        end = floor(span.end / WORD_CODE_BYTES)
        return struct(start.cast("int").alias("start"), end.cast("int").alias("end"))

    byte_spans = _repeated_spans(
        documents, WORD_CODE_BYTES * min_words, max_index_bytes, _word_codes
    )
    return byte_spans.select(
        "key", transform("spans", to_word_span).alias("word_spans")
    )


def _repeated_spans(
    documents: DataFrame,
    window: int,
    max_index_bytes: int,
    recode: Recode | None = None,
) -> DataFrame:
    """Return ``spans`` for each ``key`` with repeats. Offsets refer to ``recode`` output if given."""
    if not 0 < 4 * window <= max_index_bytes <= MAX_SYMBOLS:
        raise ValueError(
            f"An index must hold from four passages to {MAX_SYMBOLS} bytes"
        )
    is_hot_anchor = col("sharers") > max_index_bytes // (2 * window)
    pieces = documents.select(
        document_key().alias("key"), lit(0).alias("start"), utf8_bytes().alias("bytes")
    )
    choices = max(window * 4 // 5, 1)
    to_index, span_dfs = [], []
    while True:
        segments = checkpoint_and_release_shuffles(
            _shared_segments(pieces, window, choices, recode)
        )
        to_index.append(segments.filter(~is_hot_anchor).drop("sharers"))
        hot_segments = segments.filter(is_hot_anchor)
        if hot_segments.isEmpty():
            break
        pieces, duplicate_spans = _deduplicate_segments(hot_segments)
        span_dfs.append(duplicate_spans)
        choices = max(choices // NARROWING, 1)
        recode = None

    matches = (
        reduce(DataFrame.unionByName, to_index)
        .repartition("anchor")
        .sortWithinPartitions("anchor")
        .transform(
            map_batches,
            partial(_match_segments, window=window),
            f"{LOCATION_SCHEMA}, end int",
        )
    )
    return merge_spans(
        reduce(
            DataFrame.unionByName, span_dfs, checkpoint_and_release_shuffles(matches)
        )
    )


def _shared_segments(
    pieces: DataFrame, window: int, choices: int, recode: Recode | None
) -> DataFrame:
    """Return the location and ``bytes`` of segments that share an ``anchor`` (``sharers`` > 1)."""
    split = partial(_segment_batches, window=window, choices=choices, recode=recode)
    segments = materialize(
        map_batches(
            pieces, split, f"{LOCATION_SCHEMA}, skip int, size int, anchor long"
        )
    )
    counts = segments.groupBy("anchor").agg(count("*").alias("sharers"))
    shared_by_piece = materialize(
        segments.join(materialize(counts.filter(col("sharers") > 1)), "anchor")
        .groupBy("key", "start")
        .agg(collect_set(struct("skip", "size", "anchor", "sharers")).alias("cuts"))
    )
    candidates, _ = split_by_bloom_filter(pieces, shared_by_piece, "key")
    search_bytes = arrow_function("binary")(recode)("bytes") if recode else col("bytes")
    return (
        candidates.join(shared_by_piece, ["key", "start"])
        .withColumn("bytes", search_bytes)
        .select("key", "start", "bytes", inline("cuts"))
        .select(
            "key",
            (col("start") + col("skip")).alias("start"),
            "anchor",
            "sharers",
            substring("bytes", col("skip") + 1, col("size")).alias("bytes"),
        )
    )


def _deduplicate_segments(segments: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return one row per distinct segment, and the spans of all that occur more than once."""
    counts = materialize(
        segments.groupBy("bytes").agg(
            count("*").alias("copies"), F.min(struct("key", "start")).alias("first")
        )
    )
    duplicates = segments.join(counts.filter(col("copies") > 1), "bytes", "left_semi")
    end = (col("start") + length("bytes")).alias("end")
    return counts.select("first.*", "bytes"), duplicates.select("key", "start", end)


def _segment_batches(
    batches: Iterator[pa.RecordBatch], window: int, choices: int, recode: Recode | None
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if recode:
            batch = batch.drop_columns("bytes").append_column(
                "bytes", recode(batch["bytes"])
            )
        bounds = chunk_bounds(
            byte_lengths(batch["bytes"]), SEGMENTS_PER_BATCH * choices
        )
        for chunk in (batch[start:stop] for start, stop in pairwise(bounds)):
            row, offset, size, anchor = split_into_segments(
                *flat_bytes(chunk["bytes"]), window, choices
            )
            yield pa.record_batch(
                {
                    "key": chunk["key"].take(row),
                    "start": chunk["start"].take(row),
                    "skip": offset.astype(np.int32),
                    "size": size.astype(np.int32),
                    "anchor": anchor,
                }
            )


def _word_codes(texts: pa.Array) -> pa.Array:
    """Encode each UTF-8 text as the concatenated hashes of its words."""
    encoded = []
    for chunk in iter_chunks(texts, ENCODE_BATCH_BYTES):
        split = pc.ascii_split_whitespace(chunk.cast(pa.binary()).view(pa.string()))
        is_word = byte_lengths(split.flatten()) > 0
        words = pc.dictionary_encode(split.flatten().view(pa.binary()))
        hashes = b"".join(
            map(xxhash.xxh64_digest, words.dictionary.to_numpy(zero_copy_only=False))
        )
        codes = np.frombuffer(hashes, np.uint8).reshape(-1, 8)[:, :WORD_CODE_BYTES]
        data = codes.take(words.indices.to_numpy()[is_word], axis=0)
        bounds = lengths_to_offsets(is_word)[split.offsets.to_numpy()]
        encoded += [data[start:stop].tobytes() for start, stop in pairwise(bounds)]
    return pa.array(encoded, pa.binary())


def _match_segments(
    batches: Iterator[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    """Yield matches of at least ``window`` bytes among segments sorted by anchor.

    Identical segments match in full. One copy is indexed if its anchor also has unique segments.
    """
    for batch in rebatch_by_group(batches, ["anchor"]):
        codes = pc.dictionary_encode(batch["bytes"]).indices.to_numpy()
        _, first_rows, counts = np.unique(codes, return_index=True, return_counts=True)
        duplicates = np.flatnonzero(counts[codes] > 1)
        yield _spans(batch, duplicates, 0, byte_lengths(batch["bytes"])[duplicates])

        anchors = batch["anchor"].to_numpy()[first_rows]
        distinct = batch.take(first_rows[np.isin(anchors, anchors[counts == 1])])
        if not distinct.num_rows:
            continue
        for start, stop in pairwise(_anchor_bounds(distinct, INDEX_BYTES)):
            segments = distinct[start:stop]
            collection_bounds = _anchor_bounds(segments, COLLECTION_BYTES)
            index = RunLengthIndex.build(
                *flat_bytes(segments["bytes"]), collection_bounds
            )
            yield _spans(segments, *index.long_matches(window))


def _anchor_bounds(segments: pa.RecordBatch, limit: int) -> np.ndarray:
    """Return row boundaries for chunks of about ``limit`` symbols that keep anchor groups intact."""
    groups = group_bounds(segments, ["anchor"])
    sizes = np.add.reduceat(byte_lengths(segments["bytes"]) + 1, groups[:-1])
    return groups[chunk_bounds(sizes, limit)]


def _spans(
    segments: pa.RecordBatch, rows: np.ndarray, start: np.ndarray | int, end: np.ndarray
) -> pa.RecordBatch:
    """Convert segment-relative spans in the given rows to document-relative spans."""
    base = segments["start"].to_numpy()[rows]
    return pa.record_batch(
        {
            "key": segments["key"].take(rows),
            "start": (base + start).astype(np.int32),
            "end": (base + end).astype(np.int32),
        }
    )


def _slices_outside_spans(
    texts: pa.Array, spans: pa.Array, should_remove: Callable[[bytes], bool] = bool
) -> Iterator[list[bytes]]:
    """Yield the slices of each text left after removing the spans that satisfy ``should_remove``."""
    for text, row_spans in zip(texts, spans.to_pylist()):
        data = text.as_py()
        removed = [
            span
            for span in row_spans or ()
            if should_remove(data[span["start"] : span["end"]])
        ]
        bounds = [
            0,
            *(span[field] for span in removed for field in ("start", "end")),
            len(data),
        ]
        yield [data[start:end] for start, end in zip(bounds[0::2], bounds[1::2])]
