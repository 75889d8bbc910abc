"""A merge-on-read Parquet table that keeps the latest row per key and writes upserts as deltas."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from propensity.operators.joins import KeyFilter
from propensity.operators.ranking import latest_per_key
from propensity.sources.output import OutputFolder
from propensity.sources.storage import StoragePath
from propensity.sources.tables import read_parquet_folders

LAYERS_FILE = "_layers.json"
# Compact once the delta-to-base row ratio or the number of deltas hits its threshold.
COMPACTION_RATIO = 0.5
COMPACTION_MAX_DELTAS = 100


class CachedBaseSubset(NamedTuple):
    """A key filter and a cached copy of the base rows that match it."""

    keys: KeyFilter
    rows: DataFrame


@dataclass(frozen=True)
class UpsertTable:
    """A table that keeps the latest row, ranked by ``order``, for each non-null ``key``.

    The table consists of a base version and subsequent deltas, which are listed in the latest
    version's manifest and merged on read. Merges are idempotent and order-independent.
    Versions older than the base are no longer needed.
    """

    output: OutputFolder
    name: str
    schema: StructType
    key: str
    order: Sequence[str]

    def read(self, base_subset: CachedBaseSubset | None = None) -> DataFrame:
        """Return the latest row per key. Base rows are shuffled only if a delta may replace them.

        Finding those rows requires a second scan of the base. With exactly one delta, they can be
        read from ``base_subset`` instead, whose filter must cover every key in that delta.
        """
        versions = list(self._layers())
        base = self._read(versions[:1])
        deltas = self._read(versions[1:])
        if len(versions) < 2:
            return base
        if base_subset is not None and len(versions) == 2:
            cached_keys = base_subset.keys.narrowed_to(base_subset.rows)
            candidates = base_subset.rows.unionByName(cached_keys.may_match(deltas))
            return cached_keys.cannot_match(self._read(versions)).unionByName(
                self._latest(candidates)
            )
        changed_keys = KeyFilter.of(deltas, self.key)
        candidates = changed_keys.may_match(base).unionByName(deltas)
        return changed_keys.cannot_match(base).unionByName(self._latest(candidates))

    def read_matching(self, key_filter: KeyFilter) -> DataFrame:
        """Return the rows of ``read`` that pass ``key_filter``, using a single scan."""
        versions = list(self._layers())
        df = key_filter.may_match(self._read(versions))
        return df if len(versions) < 2 else self._latest(df)

    def merge(self, changes: DataFrame) -> None:
        """Upsert ``changes`` by writing a delta that is hash-partitioned by key."""
        base_count, *delta_counts = self._add_layer(
            self._latest(changes), self._layers()
        ).values()
        if (
            sum(delta_counts) > COMPACTION_RATIO * base_count
            or len(delta_counts) >= COMPACTION_MAX_DELTAS
        ):
            self.compact()

    def compact(self) -> None:
        """Rewrite the base and its deltas as a new, self-contained base version."""
        self._add_layer(self.read(), {})

    def _add_layer(
        self, df: DataFrame, existing_layers: dict[str, int]
    ) -> dict[str, int]:
        layers = dict(existing_layers)

        def write_layer(folder: str) -> None:
            df.write.parquet(folder)
            version = folder.rpartition("/")[2]
            layers[version] = read_parquet_folders(
                self._footer_session, self.schema, [folder]
            ).count()
            StoragePath(self.output.spark, f"{folder}/{LAYERS_FILE}").write_json(layers)

        self.output.save(self.name, write_layer)
        return layers

    @cached_property
    def _footer_session(self) -> SparkSession:
        """A separate session that uses aggregate pushdown to count rows from Parquet footers."""
        # Counting during the write requires an Observation. In Spark 4.1, that makes the caller's
        # session unserializable, which breaks scoring with MLlib's logistic regression model.
        session = self.output.spark.newSession()
        session.conf.set("spark.sql.sources.useV1SourceList", "")
        session.conf.set("spark.sql.parquet.aggregatePushdown", "true")
        return session

    def _layers(self) -> dict[str, int]:
        """Return the row count of each active version, base first."""
        if not self.output.has(self.name):
            return {}
        latest_path = self.output.location(self.name)
        return StoragePath(
            self.output.spark, f"{latest_path}/{LAYERS_FILE}"
        ).read_json()

    def _latest(self, df: DataFrame) -> DataFrame:
        return latest_per_key(df, [self.key], self.order)

    def _read(self, versions: Sequence[str]) -> DataFrame:
        folders = [f"{self.output.path}/{self.name}/{version}" for version in versions]
        return read_parquet_folders(self.output.spark, self.schema, folders)
