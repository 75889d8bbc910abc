"""Encode categorical and numeric columns as feature vectors with named slots.

The vectors match those of MLlib's ``StringIndexer``, ``OneHotEncoder`` and ``VectorAssembler``.
They are built from column expressions instead, because those stages do not support row weights,
reject empty strings and single-valued columns, and fail the job on an unseen category.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import asdict, dataclass
from typing import NamedTuple

from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    desc,
    get,
    lit,
    pmod,
    row_number,
)

from propensity.functions.columns import (
    all_of,
    column,
    is_number,
    literal_array,
    one_hot,
    position_in,
)
from propensity.operators.reshape import unpivot_categorical
from propensity.runtime import materialize
from propensity.sources.storage import StoragePath

ENCODING_FILE = "encoding.json"


class FeatureSlot(NamedTuple):
    """A position in the feature vector. ``category`` is None for a numeric feature."""

    column_name: str
    category: str | None = None


@dataclass(frozen=True)
class FeatureLayout:
    """A one-hot block per categorical column, followed by the unscaled numeric features."""

    blocks: Mapping[str, Sequence[str]]
    numeric: Sequence[str]

    @classmethod
    def covering(cls, layouts: Iterable[FeatureLayout]) -> FeatureLayout:
        """Return the union of the given layouts, so that their models can share vectors."""
        blocks: dict[str, list[str]] = {}
        numeric_cols = []
        for name, category in dict.fromkeys(
            slot for layout in layouts for slot in layout.slots
        ):
            if category is None:
                numeric_cols.append(name)
            else:
                blocks.setdefault(name, []).append(category)
        return cls(blocks, numeric_cols)

    @property
    def slots(self) -> list[FeatureSlot]:
        indicators = [
            FeatureSlot(name, value)
            for name, block in self.blocks.items()
            for value in block
        ]
        return indicators + [FeatureSlot(name) for name in self.numeric]

    def features(self) -> Column:
        """Return the feature vector as a dense array of doubles that other tools can read."""
        blocks = [
            one_hot(column(name), block) for name, block in self.blocks.items() if block
        ]
        return concat(*blocks, array(*map(column, self.numeric)).cast("array<double>"))

    def with_vector(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add the features as an MLlib vector, which is sparse unless most slots are nonzero."""
        index_cols = {
            f"_code_{index}": pmod(
                position_in(column(source), block) - 1, len(block) + 1
            ).alias(
                "code",
                metadata={"ml_attr": {"type": "nominal", "num_vals": len(block) + 1}},
            )
            for index, (source, block) in enumerate(self.blocks.items())
            if block
        }
        numeric_cols = {
            f"_value_{index}": column(source)
            for index, source in enumerate(self.numeric)
        }
        one_hot_cols = [f"{index_col}_block" for index_col in index_cols]
        staged_df = (
            df.select("*", *index_cols.values())
            .toDF(*df.columns, *index_cols)
            .withColumns(numeric_cols)
        )
        if index_cols:
            # Category sizes come from the column metadata, so this fit does not scan the data.
            encoder = OneHotEncoder(
                inputCols=list(index_cols), outputCols=one_hot_cols
            ).fit(staged_df)
            staged_df = encoder.transform(staged_df)
        assembler = VectorAssembler(
            inputCols=[*one_hot_cols, *numeric_cols], outputCol=output_col
        )
        return (
            assembler.transform(staged_df)
            .withMetadata(output_col, {})
            .drop(*index_cols, *one_hot_cols, *numeric_cols)
        )

    def set_slots(self) -> list[Column]:
        """Return the vector index of each block's active slot, or -1 if the block is all zeros."""
        active_slots, offset = [], 0
        for name, block in self.blocks.items():
            slot_lookup = literal_array(
                [-1, *range(offset, offset + len(block))], "int"
            )
            active_slots.append(get(slot_lookup, position_in(column(name), block)))
            offset += len(block)
        return active_slots

    def dot(self, coefficients: Column) -> Column:
        """Compute the dot product with a coefficient array without building the feature vector."""
        total = lit(0.0)
        for slot in self.set_slots():
            total += coalesce(get(coefficients, slot), lit(0.0))
        for slot, name in enumerate(self.numeric, len(self.slots) - len(self.numeric)):
            total += get(coefficients, slot) * column(name)
        return total


@dataclass(frozen=True)
class Encoding:
    """A training set's categories, most frequent first, and its numeric columns.

    The last category of each column is the reference level: it has no slot and encodes as zeros.
    """

    categories: Mapping[str, Sequence[str]]
    numeric: Sequence[str]

    @classmethod
    def from_counts(
        cls,
        category_counts: Mapping[str, Mapping[str, int]],
        numeric_cols: Sequence[str],
    ) -> Encoding:
        """Order each column's categories by descending count, breaking ties by code point."""
        sorted_categories = {
            name: sorted(sorted(counts), key=counts.get, reverse=True)
            for name, counts in category_counts.items()
        }
        return cls(sorted_categories, list(numeric_cols))

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> Encoding:
        return cls(**StoragePath(spark, f"{folder}/{ENCODING_FILE}").read_json())

    def save(self, spark: SparkSession, folder: str) -> None:
        StoragePath(spark, f"{folder}/{ENCODING_FILE}").write_json(asdict(self))

    @property
    def layout(self) -> FeatureLayout:
        return FeatureLayout(
            {name: levels[:-1] for name, levels in self.categories.items()},
            self.numeric,
        )

    def knows(self) -> Column:
        """Return true where every category was seen in training. Never null."""
        return all_of(
            position_in(column(name), levels) > 0
            for name, levels in self.categories.items()
        )

    def can_encode(self) -> Column:
        """Return true where no category is unseen and no numeric value is missing. Never null."""
        return self.knows() & all_of(map(is_number, self.numeric))

    def encode(self, df: DataFrame) -> DataFrame:
        """Add a ``features`` column, dropping rows that cannot be encoded."""
        return df.filter(self.can_encode()).withColumn(
            "features", self.layout.features()
        )


def category_index(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Index each column's categories from 0 by descending count, breaking ties by code point."""
    grouped = unpivot_categorical(df, columns).groupBy("column_name", "category")
    counts = grouped.agg(count("*").alias("row_count"))
    # The window runs over one row per category, not the full table.
    frequency_window = Window.partitionBy("column_name").orderBy(
        desc("row_count"), "category"
    )
    return counts.withColumn("category_index", row_number().over(frequency_window) - 1)


def with_category_indexes(
    df: DataFrame, index_df: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Add ``<column>_index`` from a ``category_index`` table, or null for unmatched categories.

    The index is materialized and joined, so it can be any size.
    """
    materialized_index = materialize(index_df)
    for name in columns:
        lookup_df = materialized_index.filter(col("column_name") == name).select(
            col("category").alias("_category"),
            col("category_index").alias(f"{name}_index"),
        )
        join_condition = column(name).cast("string") == col("_category")
        df = df.join(lookup_df, join_condition, "left").drop("_category")
    return df


def unseen_categories(
    df: DataFrame, train_df: DataFrame, columns: Sequence[str], key: str
) -> DataFrame:
    """Count rows and distinct keys for each category that is null or absent from ``train_df``."""
    join_keys = ["column_name", "category"]
    known_categories = materialize(unpivot_categorical(train_df, columns).distinct())
    return (
        unpivot_categorical(df, columns, [key])
        .join(known_categories, join_keys, "left_anti")
        .groupBy(*join_keys)
        .agg(count("*").alias("row_count"), count_distinct(key).alias("key_count"))
    )
