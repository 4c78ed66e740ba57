"""Pack documents into training sequences using bulk-synchronous best-fit bin packing.

Each pass range-sorts the pending pieces together with the gaps (the free space in each sequence),
largest first. A sequential sweep in that order would push every gap onto a stack and assign each
piece the top one, which is the tightest gap that fits. The stack height is a running total, so the
sweep can run in parallel: a piece's gap is the preceding entry at the same height, and pieces that
compete for a gap are assigned by rank. The gaps are then updated for the next pass.

A gap with room for several of the longest pieces accepts several in one pass. The longest pending
length therefore roughly halves with each pass, and the pass count does not grow with the data.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordloom.llm.documents import deduplicate_by_doc_id, select_texts
from wordloom.llm.ragged import (
    Ragged,
    lengths_to_offsets,
    concat_ranges,
    split_batches_by_bytes,
)
from wordloom.llm.tokenizer import SharedTokenizer
from wordloom.plans.ordering import with_running_totals
from wordloom.plans.scratch import Scratch, store

_SWEEP_SORT_COLUMNS = ["minus_size", "is_piece", "id", "part"]


def split_into_pieces(
    docs: DataFrame, tokenizer_file: str, capacity: int, end_id: int
) -> DataFrame:
    """Tokenize each document, append ``end_id``, and split into pieces of up to ``capacity`` tokens.

    The output columns are ``doc_id``, ``piece`` (zero-based), ``start`` (the token offset in the
    document), ``length`` and ``ids`` (little-endian unsigned 32-bit integers). Every piece except
    a document's last has exactly ``capacity`` tokens.

    A null or empty text produces one piece containing only ``end_id``. Other columns are ignored,
    and empty input produces empty output. Rows with a null or duplicate ``doc_id`` are handled by
    ``documents.deduplicate_by_doc_id``.
    """
    if capacity < 1:
        raise ValueError("capacity must be positive")
    tokenizer = SharedTokenizer(docs.sparkSession, tokenizer_file)

    def tokenize_and_split(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_bytes(batches, "text"):
            token_ids = tokenizer.encoder().encode(Ragged.from_binary(batch["text"]))
            n_pieces = token_ids.lengths // capacity + 1
            piece_indices = concat_ranges(0, n_pieces)
            lengths = np.minimum(
                np.repeat(token_ids.lengths + 1, n_pieces) - piece_indices * capacity,
                capacity,
            )
            piece_tokens = Ragged(
                np.insert(token_ids.values, token_ids.offsets[1:], end_id),
                lengths_to_offsets(lengths),
            )
            yield pa.record_batch(
                {
                    "doc_id": np.repeat(np.asarray(batch["doc_id"]), n_pieces),
                    "piece": piece_indices.astype(np.int32),
                    "start": piece_indices * capacity,
                    "length": lengths,
                    "ids": piece_tokens.to_binary().cast(pa.binary()),
                }
            )

    schema = "doc_id bigint, piece int, start bigint, length bigint, ids binary"
    return select_texts(deduplicate_by_doc_id(docs)).mapInArrow(
        tokenize_and_split, schema
    )


def pack_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset``, laid out contiguously from 0.

    Rows are keyed by ``doc_id`` and ``piece``, and ``length`` must be between 1 and ``capacity``.
    Ties on length are broken by ascending id, so the result does not depend on the partitioning.
    Existing ``sequence_id`` and ``offset`` columns are replaced. Other columns pass through and
    are not involved in the packing passes. Empty input produces empty output.
    """
    pieces = store(pieces.drop("sequence_id", "offset"))
    assignments = _assign_pieces(pieces, capacity)
    return pieces.join(assignments, ["doc_id", "piece"])


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence with its concatenated ``ids``, ``doc_ids`` and ``offsets``."""
    sorted_pieces = F.expr(
        "sort_array(collect_list(struct(offset, doc_id, ids))) AS pieces"
    )
    sequences = packed.groupBy("sequence_id").agg(sorted_pieces)
    return sequences.selectExpr(
        "sequence_id",
        "aggregate(pieces.ids, X'', (so_far, ids) -> so_far || ids) AS ids",
        "pieces.doc_id AS doc_ids",
        "pieces.offset AS offsets",
    )


def _assign_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Run packing passes until every piece is assigned to a sequence.

    Each state row is a gap, a pending piece or a piece assigned in the latest pass.
    """
    state = pieces.selectExpr(
        "true AS is_piece",
        "bigint(doc_id) AS id",
        "piece AS part",
        "bigint(length) AS size",
        "bigint(NULL) AS sequence_id",
    )
    assigned, n_sequences = state.limit(0), 0
    with Scratch() as scratch:
        while True:
            pending_counts, gap_counts, max_sequence_id = _compute_size_histograms(
                state
            )
            n_sequences = max(n_sequences, max_sequence_id + 1)
            if not pending_counts:
                break
            if (
                None in pending_counts
                or min(pending_counts) < 1
                or max(pending_counts) > capacity
            ):
                raise ValueError(f"every length must lie from 1 to {capacity}")
            state = scratch.store(
                _run_packing_pass(
                    state, pending_counts, gap_counts, n_sequences, capacity
                )
            )
            assigned = assigned.union(
                state.where("is_piece AND sequence_id IS NOT NULL")
            )
        window_sql = "PARTITION BY sequence_id ORDER BY size DESC, id, part ROWS UNBOUNDED PRECEDING"
        offset_sql = f"sum(size) OVER ({window_sql}) - size AS offset"
        return store(
            assigned.selectExpr(
                "id AS doc_id", "part AS piece", "sequence_id", offset_sql
            )
        )


def _compute_size_histograms(
    state: DataFrame,
) -> tuple[dict[int, int], dict[int, int], int]:
    """Return pending piece counts by size, gap counts by size, and the highest sequence id in use."""
    grouped = state.groupBy("is_piece", F.isnull("sequence_id").alias("waits"), "size")
    rows = grouped.agg(
        F.expr("count(*) AS n"), F.expr("max(sequence_id) AS last")
    ).collect()
    return (
        {row.size: row.n for row in rows if row.waits},
        {row.size: row.n for row in rows if not row.is_piece},
        max((row.last for row in rows if not row.waits), default=-1),
    )


def _run_packing_pass(
    state: DataFrame,
    pending_counts: dict[int, int],
    gap_counts: dict[int, int],
    n_sequences: int,
    capacity: int,
) -> DataFrame:
    max_length = max(pending_counts)
    pieces_per_sequence = capacity // max_length
    usable_gaps = state.where(f"NOT is_piece AND size >= {min(pending_counts)}")
    n_slots_sql = f"least(greatest(size div {max_length}, 1), {_min_pieces_per_gap(pending_counts, gap_counts, capacity)})"
    entries = state.where("sequence_id IS NULL").selectExpr(
        "-size", "is_piece", "id", "part"
    )
    entries = entries.union(
        usable_gaps.selectExpr(
            "-size", "is_piece", "id", f"explode(sequence(1, int({n_slots_sql})))"
        )
    )
    with_heights = with_running_totals(
        entries.toDF(*_SWEEP_SORT_COLUMNS),
        _SWEEP_SORT_COLUMNS,
        height="if(is_piece, -1, 1)",
    )
    # Each height is crossed at most twice per size, so window partitions stay small despite ties.
    height_window_sql = (
        f"PARTITION BY height + int(is_piece) ORDER BY {', '.join(_SWEEP_SORT_COLUMNS)}"
    )
    matched = with_heights.selectExpr(
        "*", "-minus_size AS size", f"lag(id) OVER ({height_window_sql}) AS gap"
    )

    # A piece that finds the stack empty takes the height to a new minimum, which gives its rank
    # among unmatched pieces. The longest of these must open new sequences. Shorter ones may too,
    # as long as the total pending length requires more sequences anyway.
    new_sequence_index_sql = f"(-1 - height) div {pieces_per_sequence}"
    capacity_shortfall = _total_size(pending_counts) - _total_size(
        {s: n for s, n in gap_counts.items() if s >= min(pending_counts)}
    )
    opens_sequence_sql = f"""size > {capacity // (pieces_per_sequence + 1)}
        OR size > {max_length // 2} AND {new_sequence_index_sql} * {capacity} < {capacity_shortfall}"""
    sequence_id_sql = f"coalesce(gap, if({opens_sequence_sql}, {n_sequences} + {new_sequence_index_sql}, NULL)) AS sequence_id"
    pieces = matched.where("is_piece").selectExpr(
        "is_piece", "id", "part", "size", sequence_id_sql
    )

    used_space = usable_gaps.selectExpr("sequence_id", f"{capacity} - size AS size")
    used_space = used_space.union(pieces.select("sequence_id", "size").dropna())
    free_space = used_space.groupBy("sequence_id").agg(
        F.expr(f"{capacity} - sum(size) AS size")
    )
    return pieces.union(
        free_space.where("size > 0").selectExpr(
            "false", "sequence_id", "0", "size", "sequence_id"
        )
    )


def _min_pieces_per_gap(
    pending_counts: dict[int, int], gap_counts: dict[int, int], capacity: int
) -> int:
    """Return the smallest per-gap piece limit that fits all pending pieces, or else ``capacity``."""
    max_length = max(pending_counts)
    n_pending = sum(pending_counts.values())

    def fits_all_pieces(limit: int) -> bool:
        return (
            sum(min(size // max_length, limit) * n for size, n in gap_counts.items())
            >= n_pending
        )

    return bisect_left(range(capacity), True, lo=1, key=fits_all_pieces)


def _total_size(histogram: dict[int, int]) -> int:
    return sum(size * n for size, n in histogram.items())
