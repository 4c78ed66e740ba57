"""Near-duplicate detection with SimHash (Charikar, 2002) and pigeonhole blocks (Manku et al., 2007).

Each fingerprint is split into blocks. Two fingerprints that differ in at most ``d`` bits differ in
at most ``d`` blocks, so they agree on at least one combination of all but ``d`` blocks.
Fingerprints are bucketed by every such combination, and the Hamming distance is verified within
each bucket.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import combinations, count, islice, repeat
from math import comb

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordloom.functions.numbers import integer_array_sql
from wordloom.llm.components import find_connected_components
from wordloom.llm.documents import deduplicate_by_doc_id, select_texts
from wordloom.llm.ragged import concat_ranges, slices_by_weight
from wordloom.plans.scratch import Scratch, store

STRIPE_ROWS = 512
MAX_TABLES = 256

_PAIRS_AT_ONCE = 2**20
_SHINGLES_AT_ONCE = 2**15
_SEED = 42


def find_near_duplicate_groups(
    docs: DataFrame, shingle: int = 4, max_distance: int = 4
) -> DataFrame:
    """Return each document's 64-bit ``fingerprint`` and its near-duplicate ``component_id``.

    ASCII letters are lowercased, and words are split on ASCII whitespace. A fingerprint bit is set
    if it is set in more than half of the XXH64 hashes (seed 42) of the text's ``shingle``-word
    shingles, so a tie gives 0. Documents are linked if their Hamming distance is at most
    ``max_distance``, and ``component_id`` is the smallest ``doc_id`` in the connected component.

    A text with fewer than ``shingle`` words forms a single shingle. Null and blank texts have
    fingerprint 0 and are linked like any other. Long texts are not truncated. Other columns are
    ignored, and empty input produces empty output. Rows with a null or duplicate ``doc_id`` are
    handled by ``documents.deduplicate_by_doc_id``.
    """
    return _group_near_duplicates(
        select_texts(deduplicate_by_doc_id(docs)), shingle, max_distance
    )


def remove_near_duplicates(
    docs: DataFrame, shingle: int = 4, max_distance: int = 4
) -> DataFrame:
    """Keep the first document of each group from ``find_near_duplicate_groups``, with all columns."""
    docs = deduplicate_by_doc_id(docs)
    duplicates = _group_near_duplicates(
        select_texts(docs), shingle, max_distance
    ).where("doc_id != component_id")
    duplicates = store(duplicates.select("doc_id"))
    return docs.join(duplicates, docs["doc_id"] == duplicates["doc_id"], "left_anti")


def compute_fingerprints(texts: DataFrame, shingle: int) -> DataFrame:
    """Return each text's ``doc_id`` and ``fingerprint`` without a shuffle. Texts must be non-null."""

    def fingerprint_batch(batch: pa.Array) -> pa.Array:
        fingerprints = [
            _compute_simhash(text.as_py(), shingle) for text in batch.cast(pa.binary())
        ]
        return pa.array(fingerprints, pa.int64())

    return texts.select(
        "doc_id", F.arrow_udf(fingerprint_batch, "bigint")("text").alias("fingerprint")
    )


def cluster_fingerprints(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Add ``component_id`` to a materialized DataFrame of ``doc_id`` and ``fingerprint``.

    Identical fingerprints collapse into one graph node, so a large group of exact duplicates
    costs no more than a single document.
    """
    with Scratch() as scratch:
        nodes = scratch.store(
            fingerprints.groupBy("fingerprint").agg(F.min("doc_id").alias("node"))
        )
        tiles = _tiles(nodes, build_block_masks(max_distance, nodes.count()), scratch)
        edges = tiles.mapInArrow(
            lambda batches: _find_near_duplicate_links(batches, max_distance),
            "node bigint, parent bigint",
        )
        components = nodes.join(
            find_connected_components(edges, scratch), "node", "left"
        )
        components = store(
            components.selectExpr(
                "fingerprint", "coalesce(parent, node) AS component_id"
            )
        )
    return fingerprints.join(components, "fingerprint").select(
        "doc_id", "fingerprint", "component_id"
    )


def build_block_masks(max_distance: int, n_fingerprints: int) -> list[int]:
    """Return a signed 64-bit mask for every combination of all but ``max_distance`` blocks.

    More blocks give more masks, each covering more bits. The block count is increased until
    unrelated fingerprints rarely collide. It affects only the cost, never the result.
    """
    for n_blocks in count(max_distance + 1):
        key_bits = 64 * (n_blocks - max_distance) // n_blocks
        has_enough_bits = key_bits > n_fingerprints.bit_length()
        if (
            has_enough_bits
            or n_blocks == 64
            or comb(n_blocks + 1, max_distance) > MAX_TABLES
        ):
            break
    bounds = [64 * i // n_blocks for i in range(n_blocks + 1)]
    blocks = [2**stop - 2**start for start, stop in zip(bounds, bounds[1:])]
    masks = map(sum, combinations(blocks, n_blocks - max_distance))
    return [mask - 2**64 * (mask >> 63) for mask in masks]


def _group_near_duplicates(
    texts: DataFrame, shingle: int, max_distance: int
) -> DataFrame:
    if shingle < 1 or not 0 <= max_distance < 64:
        raise ValueError(
            "shingle must be positive, and max_distance must lie from 0 to 63"
        )
    return cluster_fingerprints(
        store(compute_fingerprints(texts, shingle)), max_distance
    )


def _compute_simhash(text: bytes, shingle: int) -> int:
    """Compute a text's SimHash. On bytes, ``lower`` and ``split`` recognize only ASCII."""
    words = text.lower().split()
    shingles = zip(
        *(islice(words, offset, None) for offset in range(min(shingle, len(words))))
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, map(b" ".join, shingles), repeat(_SEED)), "<u8"
    )
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _SHINGLES_AT_ONCE):
        bits = np.unpackbits(hashes[start : start + _SHINGLES_AT_ONCE].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int(np.packbits(2 * bit_counts > len(hashes)).view("<i8")[0])


def _tiles(nodes: DataFrame, masks: list[int], scratch: Scratch) -> DataFrame:
    """Group fingerprints that agree under a mask into tiles of bounded size, one per row.

    To handle skew, a large bucket is hash-partitioned into stripes, and each pair of stripes
    forms a separate tile.
    """
    bucketed = nodes.selectExpr(
        "*", f"explode({integer_array_sql(masks)}) AS mask"
    ).selectExpr("xxhash64(mask, fingerprint & mask) AS bucket", "node", "fingerprint")
    bucket_sizes = bucketed.groupBy("bucket").count().where("count > 1")
    stripe_counts = bucket_sizes.selectExpr(
        "bucket", f"int(ceil(count / {STRIPE_ROWS})) AS n_stripes"
    )
    members = bucketed.join(
        scratch.store(stripe_counts).hint("merge"), "bucket"
    ).selectExpr(
        "*",
        "int(pmod(xxhash64(fingerprint), n_stripes)) AS stripe",
        "explode(sequence(0, n_stripes - 1)) AS other",
    )
    tiles = members.groupBy(
        "bucket", F.least("stripe", "other"), F.greatest("stripe", "other")
    )
    return tiles.agg(F.expr("collect_list(struct(node, fingerprint)) AS tile")).select(
        "tile"
    )


def _find_near_duplicate_links(
    batches: Iterable[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    """Verify all pairs within each tile and emit only a star graph per connected component."""
    for batch in batches:
        tile_sizes = np.asarray(batch["tile"].value_lengths(), np.int64)
        for tile_slice in slices_by_weight(tile_sizes**2 // 2, _PAIRS_AT_ONCE):
            nodes, fingerprints = map(
                np.asarray, batch["tile"][tile_slice].flatten().flatten()
            )
            n_preceding = concat_ranges(0, tile_sizes[tile_slice])
            right = np.repeat(np.arange(len(nodes)), n_preceding)
            left = concat_ranges(np.arange(len(nodes)) - n_preceding, n_preceding)
            is_match = (
                np.bitwise_count(
                    (fingerprints[left] ^ fingerprints[right]).view(np.uint64)
                )
                <= max_distance
            )
            yield pa.record_batch(
                _build_star_links(nodes[left[is_match]], nodes[right[is_match]])
            )


def _build_star_links(
    src_nodes: np.ndarray, dst_nodes: np.ndarray
) -> dict[str, np.ndarray]:
    """Return an edge from each non-root node to the smallest node in its connected component."""
    nodes, edges = np.unique(np.stack([src_nodes, dst_nodes]), return_inverse=True)
    edges = edges.reshape(2, -1)
    parents = np.arange(len(nodes))
    while edges.size:
        np.minimum.at(parents, edges.max(axis=0), edges.min(axis=0))
        while not np.array_equal(parents[parents], parents):
            parents = parents[parents]
        edges = parents[edges]
        edges = edges[:, edges[0] != edges[1]]
    is_non_root = nodes[parents] != nodes
    return {"node": nodes[is_non_root], "parent": nodes[parents[is_non_root]]}
