"""Exact substring deduplication across documents, using a depth-limited suffix sort.

Two suffixes start with the same window of bytes if and only if a sort limited to that depth puts
them in the same group. Suffixes are therefore sorted with most-significant-digit radix passes up
to the window length, and every group that spans multiple documents is a duplicate window.

Suffixes are partitioned by their *anchor*, the minimum hash of the short substrings in their
window (a minimizer; Roberts et al., 2004). Equal windows have equal anchors, as do most adjacent
windows, which are shuffled together as one *strip* of text. This shuffles about four bytes per
suffix instead of a whole window. Hashes are only used to partition; equality is checked on bytes.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, replace
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wordloom.llm.documents import (
    join_doc_results,
    apply_text_edits,
    deduplicate_by_doc_id,
    let,
    select_texts,
)
from wordloom.llm.ragged import (
    Ragged,
    lengths_to_offsets,
    concat_ranges,
    rolling_hashes,
    find_run_starts,
)
from wordloom.plans.parallel import task_count
from wordloom.plans.scratch import Scratch, store

BUCKET_SUFFIXES = 2**20
SORTED_BYTES = 2**22
SEGMENT_BYTES = 2**22

_ANCHOR_BYTES = 16
_SLOTS_PER_BUCKET = 64
_STRIPS_AT_ONCE = 2**18
_BLOCKS = pa.schema({"bucket": pa.int64(), "block": pa.binary()})
_SPANS = pa.schema({"doc_id": pa.int64(), "start": pa.int32(), "stop": pa.int32()})
_SPAN_TYPES = ("<i8", "<i4", "<i4")
_STRIP_TYPES = ("<i8", "<u4", "<i4", "<i4", "<i4", "u1")


def find_repeats(docs: DataFrame, window: int = 50, waves: int = 2) -> DataFrame:
    """Return each document's ``n_bytes``, ``spans`` to remove, and concatenated ``kept`` bytes.

    A UTF-8 byte is removed if it lies in a substring of ``window`` bytes that also occurs in a
    document with a smaller ``doc_id``. Substrings are matched against the original input and never
    cross documents; duplicates within one document are kept. ``spans`` are the maximal removed
    ranges, with a zero-based ``start`` and exclusive ``stop``. The sort runs in ``waves``
    sequential passes, which divides its peak disk usage by that number.

    Null text is treated as empty, and text shorter than the window is unchanged. Very long text is
    read in overlapping segments. Other columns are ignored, and empty input gives empty output.
    Rows with a null or duplicate ``doc_id`` are handled by ``documents.deduplicate_by_doc_id``.
    """
    texts = select_texts(deduplicate_by_doc_id(docs))
    texts_with_spans = join_doc_results(
        texts, _find_repeated_spans(texts, window, waves)
    )
    return texts_with_spans.select(
        "doc_id",
        F.octet_length("text").cast("long").alias("n_bytes"),
        F.coalesce("spans", F.array()).alias("spans"),
        _remove_spans(F.col("text"), F.col("spans"), whole_characters=False)
        .cast("binary")
        .alias("kept"),
    )


def remove_repeats(docs: DataFrame, window: int = 50, waves: int = 2) -> DataFrame:
    """Remove the spans found by ``find_repeats`` from each document, preserving all columns.

    A whole character is removed if any of its bytes is, so the text remains valid UTF-8. Null text
    stays null, and a fully duplicated document is kept with empty text. ``n_chars`` is updated,
    and other columns pass through regardless of their names.
    """
    docs = deduplicate_by_doc_id(docs)
    spans = _find_repeated_spans(select_texts(docs), window, waves)
    return apply_text_edits(
        docs, spans, lambda text, edit: _remove_spans(text, edit["spans"], True)
    )


def _find_repeated_spans(texts: DataFrame, window: int, waves: int) -> DataFrame:
    if window < 1 or waves < 1:
        raise ValueError("window and waves must be positive")
    partitioner = _plan_partitioning(texts, window, waves)
    with Scratch() as scratch:
        wave_spans = [
            scratch.store(_find_spans_in_wave(texts, partitioner, wave))
            for wave in range(waves)
        ]
        endpoints = reduce(DataFrame.union, wave_spans).groupBy("doc_id")
        endpoints = endpoints.agg(
            *(F.sort_array(F.collect_list(c)).alias(c) for c in ("start", "stop"))
        )
        # With starts and stops sorted separately, a merged span ends at any stop before the next start.
        merge_expr = """zip_with(
            filter(start, (place, k) -> k = 0 OR place > stop[k - 1]),
            filter(stop, (place, k) -> k = size(start) - 1 OR place < start[k + 1]),
            (a, b) -> named_struct('start', a, 'stop', b)) AS spans"""
        return store(endpoints.selectExpr("doc_id", merge_expr))


@dataclass(frozen=True)
class _SuffixPartitioner:
    """Hashes anchors to slots and distributes the slots across waves and buckets.

    To mitigate skew, suffixes in a ``hot`` slot are partitioned by the hash of their whole window
    instead, which spreads the distinct windows around a very frequent substring over all buckets.
    """

    window: int
    waves: int
    n_buckets: int
    hot: tuple[int, ...] = ()

    def slots(self, anchors: np.ndarray) -> np.ndarray:
        return (anchors % (self.waves * self.n_buckets * _SLOTS_PER_BUCKET)).astype(
            np.int64
        )


class _Strips(NamedTuple):
    """Strips with their bytes concatenated. Each occurs at ``n_places`` offsets in its document."""

    doc_ids: np.ndarray
    anchors: np.ndarray
    lengths: np.ndarray
    n_places: np.ndarray
    places: np.ndarray
    data: np.ndarray

    @classmethod
    def unpack(cls, blocks: list[bytes]) -> _Strips:
        return cls(*_deserialize_columns(blocks, _STRIP_TYPES))

    def where(self, mask: np.ndarray) -> _Strips:
        positions = self.places[np.repeat(mask, self.n_places)]
        data = self.data[np.repeat(mask, self.lengths)]
        return type(self)(*(column[mask] for column in self[:4]), positions, data)


def _plan_partitioning(texts: DataFrame, window: int, waves: int) -> _SuffixPartitioner:
    """Choose the bucket count and detect hot slots.

    A slot is hot if it has more suffixes than the target bucket size, so there are fewer hot slots
    than buckets. Each chunk of text reports only the slots that exceed half a bucket's share of
    that chunk, so a slot is undercounted by at most half a bucket.
    """
    n_bytes = texts.select(F.sum(F.octet_length("text"))).first()[0] or 0
    n_buckets = max(
        n_bytes // (waves * BUCKET_SUFFIXES) + 1, task_count(texts.sparkSession)
    )
    partitioner = _SuffixPartitioner(window, waves, n_buckets)

    def count_suffixes(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, _, segments in _iter_segments(batches, window):
            _, counts, anchors = _find_strips(segments, partitioner, range(waves))
            slots, slot_indices = np.unique(
                partitioner.slots(anchors), return_inverse=True
            )
            totals = np.bincount(slot_indices, counts).astype(np.int64)
            is_heavy = totals > counts.sum() / (2 * waves * n_buckets)
            yield pa.record_batch({"slot": slots[is_heavy], "n": totals[is_heavy]})

    counts_by_slot = texts.mapInArrow(count_suffixes, "slot bigint, n bigint").groupBy(
        "slot"
    )
    hot_slots = counts_by_slot.agg(F.sum("n").alias("n")).where(
        F.col("n") > n_bytes // (waves * n_buckets)
    )
    return replace(partitioner, hot=tuple(row.slot for row in hot_slots.collect()))


def _find_spans_in_wave(
    texts: DataFrame, partitioner: _SuffixPartitioner, wave: int
) -> DataFrame:
    """Return unordered, possibly overlapping spans that cover one wave's duplicate windows."""

    def partition_strips(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for doc_ids, segment_starts, segments in _iter_segments(
            batches, partitioner.window
        ):
            starts, counts, anchors = _find_strips(segments, partitioner, [wave])
            for batch_start in range(0, len(starts), _STRIPS_AT_ONCE):
                batch_slice = slice(batch_start, batch_start + _STRIPS_AT_ONCE)
                segment_indices = (
                    np.searchsorted(segments.offsets, starts[batch_slice], "right") - 1
                )
                positions = (
                    starts[batch_slice]
                    - segments.offsets[segment_indices]
                    + segment_starts[segment_indices]
                )
                strips = _copy_strips(
                    segments.values,
                    starts[batch_slice],
                    counts[batch_slice],
                    partitioner.window,
                )
                yield _blocks(
                    strips,
                    doc_ids[segment_indices],
                    positions,
                    anchors[batch_slice],
                    partitioner,
                )

    def sort_bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer = []
        buffered_bytes = 0
        max_bytes = SORTED_BYTES
        for batch in batches:
            for block in batch["block"].to_pylist():
                if batch["bucket"][0].as_py() < 0:
                    yield pa.record_batch(
                        _deserialize_columns([block], _SPAN_TYPES), _SPANS
                    )
                    continue
                # A passage found in every chunk adds one strip per chunk. Fully duplicated strips
                # can be dropped once reported, so sort such buckets incrementally to bound memory.
                if buffered_bytes > max_bytes:
                    spans, remaining = _sort_strips(
                        _Strips.unpack(buffer), partitioner.window
                    )
                    yield spans
                    buffer = [_serialize_columns(remaining, _STRIP_TYPES)]
                    buffered_bytes = len(buffer[0])
                    max_bytes = max(max_bytes, 2 * len(buffer[0]))
                buffer.append(block)
                buffered_bytes += len(block)
        yield _sort_strips(_Strips.unpack(buffer), partitioner.window)[0]

    blocks = texts.mapInArrow(partition_strips, "bucket bigint, block binary")
    return blocks.groupBy("bucket").applyInArrow(
        sort_bucket, "doc_id bigint, start int, stop int"
    )


def _iter_segments(
    batches: Iterable[pa.RecordBatch], window: int
) -> Iterator[tuple[np.ndarray, np.ndarray, Ragged]]:
    """Yield bounded chunks of text as (document ids, segment start offsets, segments).

    Segments of the same text overlap so that each window lies in exactly one segment.
    """

    def build_chunk() -> tuple[np.ndarray, np.ndarray, Ragged]:
        doc_ids, segment_starts, segments = zip(*buffer)
        return (
            np.array(doc_ids),
            np.array(segment_starts),
            Ragged.from_binary(list(segments)),
        )

    buffer, buffered_bytes = [], 0
    for batch in batches:
        for doc_id, value in zip(
            batch["doc_id"].to_pylist(), batch["text"].cast(pa.binary())
        ):
            text = value.as_py()
            for start in range(0, len(text) - window + 1, SEGMENT_BYTES):
                buffer.append(
                    (doc_id, start, text[start : start + SEGMENT_BYTES + window - 1])
                )
                buffered_bytes += len(buffer[-1][2])
                if buffered_bytes >= SEGMENT_BYTES:
                    yield build_chunk()
                    buffer, buffered_bytes = [], 0
    if buffer:
        yield build_chunk()


def _find_strips(
    segments: Ragged, partitioner: _SuffixPartitioner, waves: Sequence[int]
) -> tuple[np.ndarray, ...]:
    """Return the starts, suffix counts and anchors of the same-anchor suffix runs in ``waves``."""
    data, offsets, window = *segments, partitioner.window
    anchor_width = min(_ANCHOR_BYTES, window // 3 + 1)
    hashes_per_window = window - anchor_width + 1
    anchors = rolling_hashes(data, anchor_width, least_of=hashes_per_window)
    max_stops = offsets[1:] - window + 1
    starts = np.union1d(find_run_starts(anchors), offsets[:-1])
    stops = np.append(starts[1:], len(anchors))
    stops = np.minimum(stops, max_stops[np.searchsorted(offsets, starts, "right") - 1])
    anchors = anchors[starts]

    # Periodic text keeps the same anchor indefinitely, so cap runs at what one occurrence covers.
    slots = partitioner.slots(anchors)
    is_hot = np.isin(slots, partitioner.hot)
    step = np.where(is_hot, 1, hashes_per_window)
    strips_per_run = (
        np.maximum(stops - starts + step - 1, 0)
        // step
        * np.isin(slots % partitioner.waves, waves)
    )
    run_indices = np.repeat(np.arange(len(starts)), strips_per_run)
    starts = starts[run_indices] + concat_ranges(0, strips_per_run) * step[run_indices]
    anchors = anchors[run_indices]
    is_hot = is_hot[run_indices]
    if is_hot.any():
        anchors[is_hot] = rolling_hashes(data, window)[starts[is_hot]]
    return starts, np.minimum(stops[run_indices] - starts, step[run_indices]), anchors


def _copy_strips(
    data: np.ndarray, starts: np.ndarray, counts: np.ndarray, window: int
) -> pa.Array:
    lengths = counts + window - 1
    max_length = lengths.max()
    rows = np.lib.stride_tricks.sliding_window_view(
        np.pad(data, (0, max_length)), max_length
    )[starts]
    mask = np.tri(max_length + 1, max_length, -1, bool)[lengths]
    return Ragged(rows[mask], lengths_to_offsets(lengths)).to_binary()


def _blocks(
    strips: pa.Array,
    doc_ids: np.ndarray,
    positions: np.ndarray,
    anchors: np.ndarray,
    partitioner: _SuffixPartitioner,
) -> pa.RecordBatch:
    """Deduplicate strips and serialize them into one compressed block per bucket.

    A strip is sent to the sort only for its earliest document. Copies in later documents are known
    duplicates and bypass the sort via a negative bucket, so a passage in every text causes no skew.
    """
    encoded = strips.dictionary_encode()
    strip_ids = np.asarray(encoded.indices)
    min_doc_ids = np.full(len(encoded.dictionary), np.iinfo(np.int64).max)
    np.minimum.at(min_doc_ids, strip_ids, doc_ids)
    is_duplicate = doc_ids > min_doc_ids[strip_ids]
    lengths = Ragged.from_binary(strips).lengths
    span_block = _serialize_columns(
        _merge_adjacent_spans(
            doc_ids[is_duplicate],
            positions[is_duplicate],
            (positions + lengths)[is_duplicate],
        ),
        _SPAN_TYPES,
    )
    blocks = {
        -1
        - hash((int(doc_ids[0]), int(positions[0]))) % partitioner.n_buckets: span_block
    }

    buckets = partitioner.slots(anchors) // partitioner.waves % partitioner.n_buckets
    candidates = np.flatnonzero(~is_duplicate)
    candidates = candidates[
        np.argsort(buckets[candidates] * len(min_doc_ids) + strip_ids[candidates])
    ]
    copy_offsets = np.append(find_run_starts(strip_ids[candidates]), len(candidates))
    unique_indices = candidates[copy_offsets[:-1]]
    unique_strips = Ragged.from_binary(strips.take(unique_indices))
    columns = [
        doc_ids[unique_indices],
        anchors[unique_indices] >> 24,
        unique_strips.lengths,
        np.diff(copy_offsets),
    ]
    bucket_bounds = [
        *find_run_starts(buckets[unique_indices]).tolist(),
        len(unique_indices),
    ]
    for start, stop in zip(bucket_bounds, bucket_bounds[1:]):
        data = unique_strips.values[
            unique_strips.offsets[start] : unique_strips.offsets[stop]
        ]
        ragged_columns = [
            positions[candidates[copy_offsets[start] : copy_offsets[stop]]],
            data,
        ]
        blocks[int(buckets[unique_indices[start]])] = _serialize_columns(
            [c[start:stop] for c in columns] + ragged_columns, _STRIP_TYPES
        )
    return pa.record_batch([list(blocks), list(blocks.values())], _BLOCKS)


def _merge_adjacent_spans(
    doc_ids: np.ndarray, starts: np.ndarray, stops: np.ndarray
) -> list[np.ndarray]:
    """Merge adjacent or overlapping spans, which must be sorted within each document."""
    is_new_span = np.ones(len(starts), bool)
    is_new_span[1:] = (doc_ids[1:] != doc_ids[:-1]) | (starts[1:] > stops[:-1])
    return [doc_ids[is_new_span], starts[is_new_span], stops[np.roll(is_new_span, -1)]]


def _serialize_columns(columns: Iterable[np.ndarray], dtypes: tuple[str, ...]) -> bytes:
    buffers = [column.astype(dtype).tobytes() for column, dtype in zip(columns, dtypes)]
    sizes = np.array([len(buffer) for buffer in buffers], "<u4")
    return zstandard.compress(b"".join([sizes.tobytes(), *buffers]), 1)


def _deserialize_columns(
    blocks: list[bytes], dtypes: tuple[str, ...]
) -> list[np.ndarray]:
    columns = [bytearray() for _ in dtypes]
    for block in blocks:
        data = memoryview(zstandard.decompress(block))
        start = 4 * len(dtypes)
        for column, size in zip(columns, np.frombuffer(data[:start], "<u4").tolist()):
            column += data[start : start + size]
            start += size
    return [np.frombuffer(column, dtype) for column, dtype in zip(columns, dtypes)]


def _sort_strips(strips: _Strips, window: int) -> tuple[pa.RecordBatch, _Strips]:
    """Return the spans of duplicate windows and the strips that are not fully duplicated."""
    offsets = lengths_to_offsets(strips.lengths)
    duplicate_offsets = _radix_sort(strips, offsets, window)
    strip_indices = np.searchsorted(offsets, duplicate_offsets, "right") - 1
    remaining = strips.where(
        np.bincount(strip_indices, minlength=len(offsets) - 1)
        <= strips.lengths - window
    )
    run_starts = find_run_starts(
        duplicate_offsets + strip_indices - np.arange(len(duplicate_offsets))
    )
    span_lengths = np.diff(run_starts, append=len(duplicate_offsets)) + window - 1
    strip_indices = strip_indices[run_starts]
    n_copies = strips.n_places[strip_indices]
    starts = strips.places[
        concat_ranges(lengths_to_offsets(strips.n_places)[strip_indices], n_copies)
    ]
    starts = starts + np.repeat(
        duplicate_offsets[run_starts] - offsets[strip_indices], n_copies
    )
    spans = [
        np.repeat(strips.doc_ids[strip_indices], n_copies),
        starts,
        starts + np.repeat(span_lengths, n_copies),
    ]
    return pa.record_batch(spans, _SPANS), remaining


def _radix_sort(strips: _Strips, offsets: np.ndarray, window: int) -> np.ndarray:
    """Return the offsets in ``strips.data`` of windows that also occur in an earlier document.

    The anchor is the first radix digit. Each pass then splits the groups by their next bytes,
    using as many as fit in a 64-bit key alongside the group id.
    """
    digits = np.ndarray(
        len(strips.data), ">u8", np.pad(strips.data, (0, 8)), strides=(1,)
    )
    candidates, group_ids, min_doc_ids = _find_cross_document_groups(
        strips.anchors, strips.doc_ids
    )
    counts = strips.lengths[candidates] - window + 1
    suffixes = concat_ranges(offsets[candidates], counts)
    group_ids = np.repeat(group_ids, counts)
    doc_ids = np.repeat(strips.doc_ids[candidates], counts)
    depth = 0
    while depth < window:
        width = min((64 - max(len(group_ids), 1).bit_length()) // 8, window - depth)
        keys = (group_ids << 8 * width) | (digits[suffixes + depth] >> 64 - 8 * width)
        order, group_ids, min_doc_ids = _find_cross_document_groups(keys, doc_ids)
        suffixes = suffixes[order]
        doc_ids = doc_ids[order]
        depth = depth + width
    return np.sort(suffixes[doc_ids > min_doc_ids])


def _find_cross_document_groups(
    keys: np.ndarray, doc_ids: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Sort by key and keep groups that span documents, since only those can contain duplicates.

    Returns the member indices in key order, with each member's group id and that group's minimum
    ``doc_id``.
    """
    order = np.argsort(keys, kind="stable")
    keys, doc_ids = keys[order], doc_ids[order]
    is_same_key = keys[1:] == keys[:-1]
    group_ids = lengths_to_offsets(~is_same_key)[: len(keys)]
    is_cross_doc = np.zeros(len(keys), bool)
    is_cross_doc[group_ids[1:][is_same_key & (doc_ids[1:] != doc_ids[:-1])]] = True
    members = np.flatnonzero(is_cross_doc[group_ids])
    group_starts = find_run_starts(group_ids[members])
    group_sizes = np.diff(group_starts, append=len(members))
    min_doc_ids = np.repeat(
        np.minimum.reduceat(doc_ids[members], group_starts), group_sizes
    )
    return (
        order[members],
        np.repeat(np.arange(len(group_starts), dtype=np.uint64), group_sizes),
        min_doc_ids,
    )


def _remove_spans(text: Column, spans: Column, whole_characters: bool) -> Column:
    """Concatenate the bytes of ``text`` that lie outside ``spans``."""

    def concat_kept_bytes(data: Column) -> Column:
        def align_boundary(position: Column, direction: int) -> Column:
            def is_char_start(offset: Column) -> Column:
                return ~F.substring(data, offset + 1, 1).between(
                    F.lit(b"\x80"), F.lit(b"\xbf")
                )

            candidates = F.sequence(position, position + 3 * direction)
            return (
                F.filter(candidates, is_char_start)[0] if whole_characters else position
            )

        def slice_bytes(start: Column, stop: Column) -> Column:
            return F.substring(
                data, start + 1, F.greatest(stop - start, F.lit(0))
            ).cast("string")

        starts = F.array_prepend(
            F.transform(spans, lambda span: align_boundary(span["stop"], 1)), 0
        )
        stops = F.transform(spans, lambda span: align_boundary(span["start"], -1))
        return F.array_join(
            F.zip_with(starts, F.array_append(stops, F.length(data)), slice_bytes), ""
        )

    return F.when(spans.isNull(), text).otherwise(
        let(text.cast("binary"), concat_kept_bytes)
    )
