"""Streaming sinks with exactly-once semantics across restarts."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from propensity.operators.joins import KeyFilter
from propensity.runtime import materialize
from propensity.sources.output import OutputFolder
from propensity.sources.tables import create_empty_dataframe, read_parquet_folders


@dataclass(frozen=True)
class BatchTable:
    """An append-only Parquet table with one atomically written partition per micro-batch."""

    output: OutputFolder
    name: str
    schema: StructType

    def read(self, before: int | None = None) -> DataFrame:
        """Read all batches, or only those with a batch ID less than ``before``."""
        table_dir = self.output / self.name
        partitions = [
            name for name in table_dir.names() if before is None or int(name) < before
        ]
        return read_parquet_folders(
            table_dir.spark, self.schema, map(table_dir.location, partitions)
        )

    def append(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Write and return a batch's partition. A replayed batch reuses the existing partition."""
        table_dir = OutputFolder(
            self.output.spark, f"{self.output.path}/{self.name}", resume=True
        )
        return table_dir.publish(f"{batch_id:08d}", df.select(self.schema.names))

    def append_new(self, df: DataFrame, batch_id: int, key: str) -> DataFrame:
        """Append one row for each non-null key not seen in an earlier batch.

        Each task deduplicates before the shuffle, so heavily duplicated keys do not cause skew.
        Previously seen keys come from the table itself, filtered at the scan to possible matches.
        """
        deduplicated = materialize(df.select(self.schema.names).dropDuplicates([key]))
        existing = KeyFilter.of(deduplicated, key).may_match(self.read(before=batch_id))
        return self.append(deduplicated.join(existing, key, "left_anti"), batch_id)


def append(output: OutputFolder, name: str, stream: DataFrame) -> DataFrame:
    """Append a stream to the named Parquet table and return the table.

    The file sink logs the files of each committed batch, so readers see each batch exactly once.
    """
    folder = f"{output.path}/{name}"
    _run_available_now(
        output, name, stream.writeStream.format("parquet").option("path", folder)
    )
    return output.spark.read.schema(stream.schema).parquet(folder)


def run_foreach_batch(
    output: OutputFolder,
    name: str,
    stream: DataFrame,
    handler: Callable[[DataFrame, int], object],
) -> None:
    """Pass each batch and its ID to ``handler``, which must tolerate a replay of the last batch."""
    _run_available_now(output, name, stream.writeStream.foreachBatch(handler))


@contextmanager
def held(batch: DataFrame) -> Iterator[DataFrame]:
    """Persist a batch within the context, so writes to multiple tables read the source once."""
    try:
        yield batch.persist()
    finally:
        batch.unpersist()


def publish_streaming_aggregate(
    output: OutputFolder,
    name: str,
    aggregate: DataFrame,
    finish: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> DataFrame:
    """Publish a small streaming aggregate in full after each batch and return the latest version.

    ``finish`` transforms the aggregate before it is published and may use any batch operation.
    """

    def publish_batch(batch: DataFrame, batch_id: int) -> None:
        output.publish(name, finish(batch))

    _run_available_now(
        output,
        name,
        aggregate.writeStream.outputMode("complete").foreachBatch(publish_batch),
    )
    if not output.has(name):
        return create_empty_dataframe(output.spark, finish(aggregate).schema)
    return output.read(name)


def _run_available_now(
    output: OutputFolder, name: str, writer: DataStreamWriter
) -> None:
    """Run a checkpointed streaming query until all available data has been processed."""
    checkpointed_writer = writer.option(
        "checkpointLocation", f"{output.path}/_progress/{name}"
    )
    query = checkpointed_writer.trigger(availableNow=True).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()
