"""Byte-level BPE encoding that tokenizes duplicated passages only once across documents.

Texts are split by content-defined chunking, using a rolling hash of the preceding bytes, so a
shared passage yields the same chunks wherever it appears. A chunk that occurs more than once in the
corpus is encoded at its first occurrence, and its token ids are joined back to every occurrence.

A chunk boundary may fall inside a word, in which case the concatenated ids of adjacent chunks can
differ from those of the full text. A window around each such boundary is therefore retokenized, and
expanded until its first and last ids match the existing ones. The result is identical to encoding
the whole text.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordloom.llm.compression import compress_text, decompress
from wordloom.llm.documents import join_doc_results, deduplicate_by_doc_id, select_texts
from wordloom.llm.ragged import (
    BATCH_BYTES,
    Ragged,
    lengths_to_offsets,
    rolling_hashes,
    slices_by_weight,
    split_batches_by_bytes,
)
from wordloom.llm.tokenizer import ID_TYPE, Encoder, SharedTokenizer
from wordloom.plans.scratch import Scratch, store

_HASHED_BYTES = 8


def encode_documents(
    docs_df: DataFrame,
    tokenizer_file: str,
    chunk_bytes: int = 256,
    with_decoded: bool = False,
) -> DataFrame:
    """Return each document's token ``ids`` and ``n_reused``, its number of bytes in shared chunks.

    The ids match those of the ``tokenizers`` library without added special tokens, truncation or
    padding. ``tokenizer_file`` must define a lossless byte-level BPE. ``chunk_bytes`` is the average
    chunk size and does not affect the ids. ``with_decoded`` adds a ``decoded`` column in the same
    pass, holding the text that ``decode_documents`` would return for the ids.

    Null or empty texts produce no ids, and long texts are encoded in full. Other columns are
    ignored, and empty input produces empty output. Rows with a null or duplicate ``doc_id`` are
    handled by ``documents.deduplicate_by_doc_id``.
    """
    if chunk_bytes < 1:
        raise ValueError("chunk_bytes must be positive")
    tokenizer = SharedTokenizer(docs_df.sparkSession, tokenizer_file)
    texts_df = select_texts(deduplicate_by_doc_id(docs_df))
    compressed_df = texts_df.select(
        "doc_id",
        F.octet_length("text").alias("n_bytes"),
        compress_text("text").alias("frame"),
    )
    shared_df = _encode_shared_chunks(texts_df, compressed_df, tokenizer, chunk_bytes)

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in _decompress_texts(batches):
            encoder = tokenizer.encoder()
            token_bytes = tokenizer.derived(_Spelling)
            boundaries = _find_chunk_boundaries(texts, chunk_bytes)
            ids, n_reused = _get_chunk_token_ids(
                texts, boundaries, batch["shared"], encoder
            )
            ids = _retokenize_boundaries(texts, boundaries, ids, encoder, token_bytes)
            columns = {
                "doc_id": batch["doc_id"],
                "ids": Ragged(ids.values.astype(np.int32), ids.offsets).to_lists(),
                "n_reused": n_reused,
            }
            if with_decoded:
                columns["decoded"] = token_bytes.decode(ids)
            yield pa.record_batch(columns)

    schema = (
        "doc_id bigint, ids array<int>, n_reused bigint"
        + ", decoded string" * with_decoded
    )
    return join_doc_results(compressed_df, shared_df).mapInArrow(encode, schema)


def decode_documents(encoded_df: DataFrame, tokenizer_file: str) -> DataFrame:
    """Return ``doc_id`` and the ``text`` decoded from each row's ``ids``, including special tokens.

    Null and unknown ids are skipped, and invalid UTF-8 is replaced with U+FFFD. Rows are decoded
    independently, so null and duplicate ``doc_id`` values pass through unchanged.
    """
    tokenizer = SharedTokenizer(encoded_df.sparkSession, tokenizer_file)

    def decode(id_lists: pa.Array) -> pa.Array:
        ids = Ragged(
            np.asarray(id_lists.flatten()),
            lengths_to_offsets(np.asarray(id_lists.value_lengths())),
        )
        return tokenizer.derived(_Spelling).decode(ids)

    ids = F.coalesce(F.array_compact("ids"), F.array())
    return encoded_df.select("doc_id", F.arrow_udf(decode, "string")(ids).alias("text"))


class _Spelling:
    """Lookup table from token id to the token's raw bytes."""

    def __init__(self, encoder: Encoder):
        config = json.loads(encoder.tokenizer.to_str())
        if (config["decoder"] or {}).get("type") != "ByteLevel" or config["normalizer"]:
            raise ValueError("the tokenizer must be byte-level and have no normalizer")
        # Printable Latin-1 bytes map to themselves; the rest map to code points from U+0100 up.
        printable_bytes = [byte for byte in range(33, 256) if chr(byte).isprintable()]
        codepoint_to_byte = dict(
            enumerate(sorted(set(range(256)) - set(printable_bytes)), 256)
        )
        bytes_by_id = [b""] * (encoder.largest_id + 2)
        for token, token_id in config["model"]["vocab"].items():
            bytes_by_id[token_id] = token.translate(codepoint_to_byte).encode(
                "latin-1", "replace"
            )
        for token in config["added_tokens"]:
            bytes_by_id[token["id"]] = token["content"].encode()
        self._spelled = pa.array(bytes_by_id, pa.large_binary())
        self._lengths = Ragged.from_binary(self._spelled).lengths

    def places(self, ids: np.ndarray) -> np.ndarray:
        """Return each token's starting byte offset, followed by the end offset of the last."""
        return lengths_to_offsets(self._lengths[ids])

    def decode(self, ids: Ragged) -> pa.Array:
        """Decode each row of token ids to text."""
        empty_token_id = len(self._spelled) - 1
        valid_ids = np.where(
            (ids.values < 0) | (ids.values > empty_token_id), empty_token_id, ids.values
        )
        data, token_offsets = Ragged.from_binary(self._spelled.take(valid_ids))
        texts = Ragged(data, token_offsets[ids.offsets]).to_binary().to_pylist()
        return pa.array([text.decode(errors="replace") for text in texts], pa.string())


def _find_chunk_boundaries(texts: Ragged, chunk_bytes: int) -> np.ndarray:
    """Return the byte offsets of all chunk boundaries.

    A boundary depends only on its own text and never splits a UTF-8 character.
    """
    hashes = rolling_hashes(texts.values[:-1], _HASHED_BYTES)
    boundaries = np.flatnonzero(hashes <= (2**64 - 1) // chunk_bytes) + _HASHED_BYTES
    text_starts = texts.offsets[np.searchsorted(texts.offsets, boundaries, "right") - 1]
    boundaries = boundaries[
        (boundaries - text_starts >= _HASHED_BYTES)
        & (texts.values[boundaries] >> 6 != 0b10)
    ]
    boundaries = np.union1d(boundaries, texts.offsets)
    return np.union1d(
        boundaries[1:][np.diff(boundaries) > chunk_bytes // 8], texts.offsets
    )


def _list_chunks(
    batches: Iterable[pa.RecordBatch], chunk_bytes: int
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches_by_bytes(batches, "text"):
        texts = Ragged.from_binary(batch["text"])
        chunks = Ragged(texts.values, _find_chunk_boundaries(texts, chunk_bytes))
        rows = np.searchsorted(texts.offsets, chunks.offsets[:-1], "right") - 1
        digests = map(xxhash.xxh3_128_digest, chunks.to_binary().to_numpy(False))
        yield pa.record_batch(
            {
                "digest": pa.array(list(digests), pa.binary()),
                "doc_id": batch["doc_id"].take(rows),
                "start": (chunks.offsets[:-1] - texts.offsets[rows]).astype(np.int32),
                "length": chunks.lengths.astype(np.int32),
            }
        )


def _encode_shared_chunks(
    texts_df: DataFrame,
    compressed_df: DataFrame,
    tokenizer: SharedTokenizer,
    chunk_bytes: int,
) -> DataFrame:
    """Return the ``start`` and ``ids`` of shared chunks, for each document that has any.

    Chunks are identified by 128-bit digests, so counting them shuffles no text. Skew from very
    frequent chunks is handled by map-side aggregation and by Spark's skew join optimization.
    """

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in _decompress_texts(batches):
            digests, starts, lengths = batch["owned"].flatten().flatten()
            starts = np.asarray(starts) + np.repeat(
                texts.offsets[:-1], _sizes(batch["owned"])
            )
            owned_chunks = Ragged.gather(texts.values, starts, np.asarray(lengths))
            ids = tokenizer.encoder().encode(owned_chunks)
            yield pa.record_batch(
                {"digest": digests, "ids": ids.to_binary().cast(pa.binary())}
            )

    schema = "digest binary, doc_id bigint, start int, length int"
    with Scratch() as scratch:
        list_chunks = partial(_list_chunks, chunk_bytes=chunk_bytes)
        chunks_df = scratch.store(texts_df.mapInArrow(list_chunks, schema))
        duplicate_digests_df = scratch.store(
            chunks_df.groupBy("digest").count().where("count > 1")
        )
        occurrences_df = scratch.store(
            chunks_df.join(duplicate_digests_df, "digest", "left_semi")
        )
        scratch.discard(chunks_df)
        first_occurrences_df = occurrences_df.groupBy("digest").agg(
            F.expr("min(struct(doc_id, start, length)) AS first")
        )
        owned_by_doc = first_occurrences_df.select("digest", "first.*").groupBy(
            "doc_id"
        )
        owned_by_doc = owned_by_doc.agg(
            F.expr("collect_list(struct(digest, start, length)) AS owned")
        )
        encoded_df = join_doc_results(compressed_df, owned_by_doc, "inner").mapInArrow(
            encode, "digest binary, ids binary"
        )
        shared_by_doc = occurrences_df.join(
            scratch.store(encoded_df), "digest"
        ).groupBy("doc_id")
        return store(
            shared_by_doc.agg(F.expr("collect_list(struct(start, ids)) AS shared"))
        )


def _decompress_texts(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, Ragged]]:
    for batch in batches:
        for row_slice in slices_by_weight(np.asarray(batch["n_bytes"]), BATCH_BYTES):
            yield batch[row_slice], Ragged.from_binary(
                decompress(batch["frame"][row_slice])
            )


def _sizes(list_array: pa.Array) -> np.ndarray:
    return np.asarray(list_array.value_lengths().fill_null(0))


def _get_chunk_token_ids(
    texts: Ragged, boundaries: np.ndarray, shared_chunks: pa.Array, encoder: Encoder
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated ids of all chunks, and each text's number of pre-encoded bytes."""
    starts, shared_ids = shared_chunks.flatten().flatten()
    rows = np.repeat(np.arange(len(shared_chunks)), _sizes(shared_chunks))
    shared_indices = np.searchsorted(
        boundaries, texts.offsets[rows] + np.asarray(starts)
    )
    lengths = np.diff(boundaries)
    unique_indices = np.setdiff1d(np.arange(len(lengths)), shared_indices)
    chunks = Ragged(texts.values, boundaries).to_binary()
    unique_chunk_ids = encoder.encode(Ragged.from_binary(chunks.take(unique_indices)))
    all_ids = pa.concat_arrays(
        [shared_ids.cast(pa.large_binary()), unique_chunk_ids.to_binary()]
    )
    ids = Ragged.from_binary(
        all_ids.take(np.argsort(np.concatenate([shared_indices, unique_indices]))),
        ID_TYPE,
    )
    return ids.values, np.bincount(
        rows, lengths[shared_indices], len(shared_chunks)
    ).astype(np.int64)


def _retokenize_boundaries(
    texts: Ragged,
    boundaries: np.ndarray,
    ids: np.ndarray,
    encoder: Encoder,
    token_bytes: _Spelling,
) -> Ragged:
    """Retokenize a window around each mid-word chunk boundary and return the ids of each text.

    A window spans two word edges, with indices ``low`` and ``high``. If the id at either end differs
    from the chunk encoding, that end is extended by a number of words that doubles each iteration.
    """
    token_offsets = token_bytes.places(ids)
    if token_offsets[-1] != len(texts.values):
        raise ValueError("the tokenizer must spell every text exactly as it is")
    edges = encoder.word_edges(texts)
    text_edges = np.searchsorted(edges, texts.offsets)
    high = np.searchsorted(edges, boundaries)
    high = np.unique(high[edges[high] != boundaries])
    low, step = high - 1, 1
    while True:
        window_ids = encoder.encode(
            Ragged.gather(texts.values, edges[low], edges[high] - edges[low])
        )
        token_start = np.searchsorted(token_offsets, edges[low])
        token_stop = np.searchsorted(token_offsets, edges[high])
        row = np.searchsorted(text_edges, low, "right") - 1
        min_edge = text_edges[row]
        max_edge = text_edges[row + 1]
        widen_left = (
            window_ids.values[window_ids.offsets[:-1]] != ids[token_start]
        ) & (low > min_edge)
        widen_right = (
            window_ids.values[window_ids.offsets[1:] - 1] != ids[token_stop - 1]
        ) & (high < max_edge)
        if not (widen_left.any() or widen_right.any()):
            break
        low, high = _merge_overlaps(
            np.maximum(low - step * widen_left, min_edge),
            np.minimum(high + step * widen_right, max_edge),
        )
        step *= 2

    # Interleave the unchanged id ranges with the retokenized windows.
    starts, stops = np.zeros((2, 2 * len(low) + 1), np.int64)
    starts[2::2], stops[::2] = token_stop, np.append(token_start, len(ids))
    starts[1::2], stops[1::2] = window_ids.offsets[:-1] + len(ids), window_ids.offsets[
        1:
    ] + len(ids)
    merged_ids = Ragged.gather(
        np.concatenate([ids, window_ids.values]), starts, stops - starts
    ).values
    return Ragged(
        merged_ids, np.searchsorted(token_bytes.places(merged_ids), texts.offsets)
    )


def _merge_overlaps(low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    low, high = np.sort(low), np.sort(high)
    is_disjoint = low[1:] >= high[:-1]
    return low[np.append(True, is_disjoint)], high[np.append(is_disjoint, True)]
