"""Null-safe joins, salted joins for skewed keys, and key pre-filtering for large tables."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    explode,
    lit,
    pmod,
    sequence,
    shiftright,
    spark_partition_id,
    when,
    xxhash64,
)

from propensity.functions.columns import all_of, column
from propensity.operators.sketches import find_frequent_keys
from propensity.runtime import get_shuffle_partitions

MAX_HOT_KEYS = 2000
FILTER_WORDS = 1 << 21


@dataclass(frozen=True)
class KeyFilter:
    """Pre-filters a large table against a set of keys without a shuffle.

    Combines a min/max predicate, pushed down to the scan, with a single-hash Bloom filter. The
    bitmap has at most ``FILTER_WORDS`` rows, so it is safe to broadcast for any number of keys.
    """

    key: str
    in_range: Column
    words: DataFrame

    @classmethod
    def of(cls, keys_df: DataFrame, key: str) -> KeyFilter:
        min_key, max_key = keys_df.agg(F.min(key), F.max(key)).first()
        return cls(
            key,
            column(key).between(min_key, max_key),
            _build_bitmap_words(keys_df, key),
        )

    def narrowed_to(self, keys_df: DataFrame) -> KeyFilter:
        """Build a filter for a subset of the keys, reusing the min/max range to save a pass."""
        return KeyFilter(
            self.key, self.in_range, _build_bitmap_words(keys_df, self.key)
        )

    def may_match(self, df: DataFrame) -> DataFrame:
        """Return all rows with a matching key, plus possible false positives."""
        return self._probe(df.filter(self.in_range), "left_semi")

    def cannot_match(self, df: DataFrame) -> DataFrame:
        """Return exactly the rows that ``may_match`` excludes."""
        return self._probe(df, "left_anti")

    def _probe(self, df: DataFrame, how: str) -> DataFrame:
        word_index, bit_mask = _bitmap_position(self.key)
        is_set = (word_index == self.words["_word"]) & (
            self.words["_bits"].bitwiseAND(bit_mask) != 0
        )
        return df.join(broadcast(self.words), is_set & self.in_range, how)


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on ``keys``, treating nulls as equal as ``groupBy`` does."""
    right_aliases = {key: f"_right_{key}" for key in keys}
    join_condition = all_of(
        column(key).eqNullSafe(column(alias)) for key, alias in right_aliases.items()
    )
    return left.join(right.withColumnsRenamed(right_aliases), join_condition, how).drop(
        *right_aliases.values()
    )


def with_group_totals(
    counts: DataFrame, group_cols: Sequence[str], measures: Sequence[str]
) -> DataFrame:
    """Add each measure's sum over its group as ``<measure>_total``.

    Uses a join rather than a window to avoid shuffling a whole group into one task.
    """
    totals = counts.groupBy(*group_cols).agg(
        *[F.sum(name).alias(f"{name}_total") for name in measures]
    )
    return join_null_safe(counts, totals, group_cols)


def join_skewed_lookup(
    df: DataFrame, lookup_df: DataFrame, key: str, how: str = "left"
) -> DataFrame:
    """Join a possibly skewed ``df`` to a large ``lookup_df`` with unique keys, salting hot keys.

    A single-pass sketch finds every key with more rows than the per-task average. Those rows are
    salted by input partition so they stay distributed, and only their lookup rows are replicated.
    """
    num_salts = min(get_shuffle_partitions(df.sparkSession), MAX_HOT_KEYS)
    is_hot = column(key).isin(find_frequent_keys(df, key, num_salts))
    salt = when(is_hot, spark_partition_id() % num_salts).otherwise(0)
    all_salts = explode(sequence(lit(0), when(is_hot, num_salts - 1).otherwise(0)))
    salted_df = df.withColumn("_salt", salt)
    return salted_df.join(
        lookup_df.withColumn("_salt", all_salts), [key, "_salt"], how
    ).drop("_salt")


def _build_bitmap_words(keys_df: DataFrame, key: str) -> DataFrame:
    word_index, bit_mask = _bitmap_position(key)
    return keys_df.groupBy(word_index.alias("_word")).agg(
        bit_or(bit_mask).alias("_bits")
    )


def _bitmap_position(key: str) -> tuple[Column, Column]:
    key_hash = xxhash64(column(key))
    bit_mask = call_function(
        "shiftleft", lit(1).cast("long"), key_hash.bitwiseAND(63).cast("int")
    )
    return pmod(shiftright(key_hash, 6), FILTER_WORDS), bit_mask
