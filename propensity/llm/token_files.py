"""Read and write a tokenized corpus as flat files of token ids, in ascending ``doc_id`` order.

The folder contains two files per part:

- ``part-N.ids``: the concatenated token ids of its documents, as little-endian uint16 if the
  vocabulary allows and uint32 otherwise. A trainer can memory-map it directly.
- ``part-N.idx``: ``INDEX_HEADER``, then two Elias-Fano sequences: the documents' token offsets, and
  their doc_ids relative to the minimum. This takes about two bytes per document, compared with
  sixteen for plain 64-bit arrays.

``manifest.parquet`` is written last. It lists the parts and their global token offsets.
"""

from __future__ import annotations

import struct
from collections.abc import Iterator
from functools import partial
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from propensity.llm.batches import lengths_to_offsets, chunk_bounds, iter_chunks
from propensity.llm.blocks import BLOCK_BYTES, ordered_blocks
from propensity.llm.elias_fano import EliasFano
from propensity.llm.files import create_file, new_folder, open_file
from propensity.llm.tables import map_batches
from propensity.llm.tokenizing import encoder_for, serialize_ids
from propensity.sources.storage import StoragePath

MAGIC = b"TOKENEF1"
# Magic bytes, bytes per token id, number of leading documents with a null doc_id, minimum doc_id.
INDEX_HEADER = struct.Struct("<8sIIq")
TEXT_BATCH_BYTES = 4 << 20
IDS_PER_BATCH = 1 << 21
DOCUMENTS_PER_BATCH = 1 << 14


def write_token_files(
    documents: DataFrame,
    folder: str,
    tokenizer_file: str,
    end_id: int,
    block_bytes: int = BLOCK_BYTES,
) -> None:
    """Tokenize every row, append ``end_id``, and write the token ids to a new or empty folder.

    A null or empty text produces only ``end_id``. Null doc_ids sort first, ties on doc_id are
    ordered by text, and duplicate rows are all written. Other columns are dropped.
    """
    folder = new_folder(documents.sparkSession, folder)
    definition = Path(tokenizer_file).read_text(encoding="utf-8")
    write_partition = partial(
        _write_part, folder=folder, definition=definition, end_id=end_id
    )
    blocks_df = ordered_blocks(documents, block_bytes)
    manifest_df = map_batches(
        blocks_df, write_partition, "part int, n_documents long, n_tokens long"
    )
    # An unpartitioned window is safe: there is one row per block, and the block count is bounded.
    start_offset = F.sum("n_tokens").over(Window.orderBy("part")) - col("n_tokens")
    manifest_df.withColumn("start", start_offset).write.parquet(
        f"{folder}/manifest.parquet"
    )


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read each document's ``doc_id``, global ``start``, ``n_tokens`` and 32-bit ``token_ids``."""
    folder = StoragePath(spark, folder).qualified()
    manifest_df = spark.read.parquet(f"{folder}/manifest.parquet")
    return manifest_df.repartitionById(max(manifest_df.count(), 1), "part").transform(
        map_batches,
        partial(_read_parts, folder=folder),
        "doc_id long, start long, n_tokens long, token_ids binary",
    )


class Part:
    """Random-access reader for the documents of one part, indexed from 0."""

    def __init__(self, folder: str, part_id: int):
        self.stem = f"{folder}/{_stem(part_id)}"
        with open_file(f"{self.stem}.idx") as index_file:
            header = INDEX_HEADER.unpack(index_file.read(INDEX_HEADER.size))
            magic, self.id_bytes, self._unnamed, self._smallest_id = header
            if magic != MAGIC:
                raise ValueError(f"{self.stem}.idx is not an index of token ids")
            self._bounds = EliasFano.read(index_file)
            self._doc_ids = EliasFano.read(index_file)

    def __len__(self) -> int:
        return self._bounds.count - 1

    def bounds(self, start: int, stop: int) -> np.ndarray:
        """Return these documents' token offsets in the part, plus the end offset of the last."""
        return self._bounds.take(np.arange(start, stop + 1)).astype(np.int64)

    def doc_ids(self, start: int, stop: int) -> pa.Array:
        ranks = np.arange(start, stop) - self._unnamed
        non_null_ids = (
            self._doc_ids.take(ranks[ranks >= 0]).view(np.int64) + self._smallest_id
        )
        return pa.concat_arrays(
            [
                pa.nulls(len(ranks) - len(non_null_ids), pa.int64()),
                pa.array(non_null_ids),
            ]
        )

    def ids(self, start: int, end: int) -> np.ndarray:
        with open_file(f"{self.stem}.ids") as stream:
            data = stream.read_at((end - start) * self.id_bytes, start * self.id_bytes)
        return np.frombuffer(data, f"<u{self.id_bytes}", count=end - start)


def _stem(part_id: int) -> str:
    return f"part-{part_id:05d}"


def _write_part(
    batches: Iterator[pa.RecordBatch], folder: str, definition: str, end_id: int
) -> Iterator[pa.RecordBatch]:
    part_id = TaskContext.get().partitionId()
    encoder = encoder_for(definition)
    id_bytes = (
        2 if max(end_id, *encoder.tokenizer.get_vocab().values()) < 1 << 16 else 4
    )
    lengths = [np.zeros(0, np.int64)]
    doc_ids = [np.zeros(0, np.int64)]
    with create_file(folder, f"{_stem(part_id)}.ids") as stream:
        for batch in batches:
            doc_ids.append(batch["doc_id"].drop_null().to_numpy().copy())
            for texts in iter_chunks(batch["text"], TEXT_BATCH_BYTES):
                token_ids, offsets = encoder.encode(texts, end_id)
                stream.write(token_ids.astype(f"<u{id_bytes}").tobytes())
                lengths.append(np.diff(offsets))

    bounds = lengths_to_offsets(np.concatenate(lengths))
    non_null_ids = np.concatenate(doc_ids)
    num_docs = len(bounds) - 1
    min_doc_id = non_null_ids[0] if len(non_null_ids) else 0
    with create_file(folder, f"{_stem(part_id)}.idx") as stream:
        stream.write(
            INDEX_HEADER.pack(MAGIC, id_bytes, num_docs - len(non_null_ids), min_doc_id)
        )
        stream.write(EliasFano.encode(bounds).to_bytes())
        stream.write(
            EliasFano.encode((non_null_ids - min_doc_id).view(np.uint64)).to_bytes()
        )
    yield pa.record_batch(
        {
            "part": pa.array([part_id], pa.int32()),
            "n_documents": [num_docs],
            "n_tokens": bounds[-1:],
        }
    )


def _read_parts(
    batches: Iterator[pa.RecordBatch], folder: str
) -> Iterator[pa.RecordBatch]:
    for entry in (entry for batch in batches for entry in batch.to_pylist()):
        part = Part(folder, entry["part"])
        for batch_start in range(0, len(part), DOCUMENTS_PER_BATCH):
            bounds = part.bounds(
                batch_start, min(batch_start + DOCUMENTS_PER_BATCH, len(part))
            )
            for start, stop in pairwise(chunk_bounds(np.diff(bounds), IDS_PER_BATCH)):
                offsets = bounds[start : stop + 1]
                yield pa.record_batch(
                    {
                        "doc_id": part.doc_ids(batch_start + start, batch_start + stop),
                        "start": entry["start"] + offsets[:-1],
                        "n_tokens": np.diff(offsets),
                        "token_ids": serialize_ids(
                            part.ids(offsets[0], offsets[-1]), offsets - offsets[0]
                        ),
                    }
                )
