"""Store a corpus as flat files of token ids, with Elias-Fano encoded document boundaries.

A corpus folder contains shards, ordered by ``doc_id``, and a manifest:

``shards/<name>.ids``
    The concatenated token ids of consecutive documents, as little-endian unsigned integers of 2
    bytes, or 4 if the vocabulary requires it. A trainer can memory-map the file.
``shards/<name>.index``
    A header of ``WLEF``, the bytes per id (32 bits) and the first ``doc_id`` (64 bits), then two
    Elias-Fano sequences: the document boundaries in the ids, and each ``doc_id`` minus the first.
``manifest``
    Parquet with one row per shard: ``name``, ``first_doc_id``, ``n_docs``, ``n_tokens`` and
    ``start``, the total number of tokens in all preceding shards.

Each task attempt writes to unique file names, and the manifest is written last. Files left by a
lost executor are therefore never read, and a folder without a manifest is not a valid corpus.
"""

from __future__ import annotations

import struct
import uuid
from bisect import bisect_left
from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession

from wordloom.errors import StorageError
from wordloom.filesystem import exists, qualify_path
from wordloom.llm.documents import deduplicate_by_doc_id, select_texts
from wordloom.llm.elias_fano import EliasFano, encode
from wordloom.llm.ragged import (
    Ragged,
    lengths_to_offsets,
    slices_by_weight,
    split_batches_by_bytes,
)
from wordloom.llm.tokenizer import ID_TYPE, Encoder, SharedTokenizer
from wordloom.plans.ordering import with_running_totals
from wordloom.plans.parallel import task_count
from wordloom.plans.scratch import Scratch

_MAGIC = b"WLEF"
_HEADER_FORMAT = "<4sIq"
_DOCS_PER_BATCH = 2**14
_IDS_PER_BATCH = 2**20


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_file: str,
    end_id: int,
    shard_tokens: int = 2**26,
) -> None:
    """Write each document's token ids plus ``end_id`` to shards of about ``shard_tokens`` tokens.

    ``folder`` must be accessible to all executors through PyArrow and must not already contain a
    corpus. Documents are never split across shards, regardless of length. Null or empty text is
    written as just ``end_id``. Other columns are ignored, and empty input gives an empty manifest.
    Rows with a null or duplicate ``doc_id`` are handled by ``documents.deduplicate_by_doc_id``.
    """
    spark = docs.sparkSession
    if exists(spark, f"{folder}/manifest"):
        raise StorageError(f"{folder} holds token files already")
    tokenizer = SharedTokenizer(spark, tokenizer_file)
    base_uri = qualify_path(spark, folder)

    def write_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        remaining_batches = split_batches_by_bytes(batches, "text")
        for first_batch in remaining_batches:
            shard_batches = chain([first_batch], remaining_batches)
            entry = _write_shard(
                shard_batches, base_uri, tokenizer.encoder(), end_id, shard_tokens
            )
            yield pa.RecordBatch.from_pylist([entry])

    texts = (
        select_texts(deduplicate_by_doc_id(docs))
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id")
    )
    schema = "name string, first_doc_id bigint, n_docs bigint, n_tokens bigint"
    with Scratch() as scratch:
        shards = scratch.store(texts.mapInArrow(write_partition, schema))
        totals = with_running_totals(shards, ["first_doc_id"], stop="n_tokens")
        manifest = totals.selectExpr(*shards.columns, "stop - n_tokens AS start")
        manifest.write.parquet(f"{folder}/manifest")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's ``doc_id``, ``start`` offset in the corpus, ``n_tokens`` and ``ids``.

    ``ids`` holds little-endian unsigned 32-bit integers and includes the end-of-document id.
    """
    if not exists(spark, f"{folder}/manifest"):
        raise StorageError(f"{folder} holds no complete token files")
    base_uri = qualify_path(spark, folder)

    def read_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            for doc_ids, batch_start, ids in TokenShard(base_uri, entry["name"]).scan():
                yield pa.record_batch(
                    {
                        "doc_id": doc_ids,
                        "start": entry["start"] + batch_start + ids.offsets[:-1],
                        "n_tokens": ids.lengths,
                        "ids": ids.to_binary().cast(pa.binary()),
                    }
                )

    shards = spark.read.parquet(f"{folder}/manifest").repartition(
        task_count(spark), "name"
    )
    return shards.mapInArrow(
        read_partition, "doc_id bigint, start bigint, n_tokens bigint, ids binary"
    )


class TokenShard:
    """Reader for one shard of the corpus at ``base_uri``. Only the index is held in memory."""

    def __init__(self, base_uri: str, name: str):
        self._files, self._path = FileSystem.from_uri(f"{base_uri}/shards/{name}")
        with self._files.open_input_file(f"{self._path}.index") as file:
            index = memoryview(file.read())
        magic, self._id_bytes, self._first_doc_id = struct.unpack_from(
            _HEADER_FORMAT, index
        )
        if magic != _MAGIC:
            raise ValueError(f"{self._path}.index is not the index of a shard")
        payload = index[struct.calcsize(_HEADER_FORMAT) :]
        self._bounds = EliasFano(payload)
        self._id_gaps = EliasFano(payload[self._bounds.n_bytes :])

    def __len__(self) -> int:
        return len(self._id_gaps)

    def document(self, doc_id: int) -> np.ndarray:
        """Fetch a document's token ids with one range read. Raise ``KeyError`` if it is missing."""
        position = bisect_left(
            range(len(self)), doc_id, key=lambda i: self._doc_ids([i])[0]
        )
        if position == len(self) or self._doc_ids([position])[0] != doc_id:
            raise KeyError(doc_id)
        return self._read(*self._bounds.take([position, position + 1]).tolist())

    def scan(self) -> Iterator[tuple[np.ndarray, int, Ragged]]:
        """Yield all documents in batches of (document ids, offset in the shard, token ids)."""
        for first_doc in range(0, len(self), _DOCS_PER_BATCH):
            positions = np.arange(
                first_doc, min(first_doc + _DOCS_PER_BATCH, len(self)) + 1
            )
            doc_ids = self._doc_ids(positions[:-1])
            bounds = self._bounds.take(positions).astype(np.int64)
            for batch_slice in slices_by_weight(np.diff(bounds), _IDS_PER_BATCH):
                start = int(bounds[batch_slice.start])
                stop = int(bounds[batch_slice.stop])
                offsets = bounds[batch_slice.start : batch_slice.stop + 1] - start
                yield doc_ids[batch_slice], start, Ragged(
                    self._read(start, stop), offsets
                )

    def _doc_ids(self, positions: np.ndarray | list[int]) -> np.ndarray:
        return self._id_gaps.take(positions).view(np.int64) + self._first_doc_id

    def _read(self, start: int, stop: int) -> np.ndarray:
        with self._files.open_input_file(f"{self._path}.ids") as file:
            data = file.read_at((stop - start) * self._id_bytes, start * self._id_bytes)
        return np.frombuffer(data, f"<u{self._id_bytes}", stop - start).astype(ID_TYPE)


def _write_shard(
    batches: Iterator[pa.RecordBatch],
    base_uri: str,
    encoder: Encoder,
    end_id: int,
    target_tokens: int,
) -> dict:
    """Write batches until the shard reaches ``target_tokens``, and return its manifest entry."""
    name = uuid.uuid4().hex
    fs, folder = FileSystem.from_uri(f"{base_uri}/shards")
    fs.create_dir(folder)
    id_bytes = 2 if max(encoder.largest_id, end_id) < 2**16 else 4
    doc_ids, lengths, n_tokens = [], [], 0
    with fs.open_output_stream(f"{folder}/{name}.ids") as file:
        for batch in batches:
            ids = encoder.encode(Ragged.from_binary(batch["text"]))
            file.write(
                np.insert(ids.values, ids.offsets[1:], end_id)
                .astype(f"<u{id_bytes}")
                .data
            )
            doc_ids.append(np.array(batch["doc_id"], copy=True))
            lengths.append(ids.lengths + 1)
            n_tokens += len(ids.values) + len(batch)
            if n_tokens >= target_tokens:
                break
    doc_ids = np.concatenate(doc_ids)
    bounds = lengths_to_offsets(np.concatenate(lengths))
    first_doc_id = int(doc_ids[0])
    with fs.open_output_stream(f"{folder}/{name}.index") as file:
        file.write(struct.pack(_HEADER_FORMAT, _MAGIC, id_bytes, first_doc_id))
        file.write(encode(bounds) + encode((doc_ids - first_doc_id).view(np.uint64)))
    return {
        "name": name,
        "first_doc_id": first_doc_id,
        "n_docs": len(doc_ids),
        "n_tokens": n_tokens,
    }
