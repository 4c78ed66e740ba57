"""I-Match fingerprints (Chowdhury et al., 2002), with randomised lexicons (Kołcz et al., 2004).

The lexicon contains the terms within an inverse document frequency (IDF) range: more common terms
are uninformative, and rarer ones are mostly noise. A *signature* is the hash of a document's sorted
distinct lexicon terms, so it ignores word order, repeated words and terms outside the range.

Changing a single lexicon term changes that signature. A fingerprint therefore includes additional
signatures, each over a random subset of the lexicon and unaffected by edits outside that subset.
Subset sizes decrease geometrically: large subsets distinguish close near-duplicates, and small ones
tolerate heavy edits.

The lexicon may cover little of a document, such as one in a rare language or one duplicated so
often that all its words are common. In that case, empty signatures fall back to out-of-lexicon
terms, sampled at the same rates, so near-duplicates are found however many there are.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wordloom.llm.documents import let, words
from wordloom.llm.ragged import (
    Ragged,
    mix64,
    concat_ranges,
    find_run_starts,
    slices_by_weight,
)
from wordloom.plans.lookup import Lookup
from wordloom.plans.ordering import with_row_number
from wordloom.plans.scratch import Scratch

_SIGNATURE_HEX_DIGITS = 8
_EMPTY_SIGNATURE = "0" * _SIGNATURE_HEX_DIGITS
_TERMS_PER_BATCH = 2**16
_TERMS_PER_ROW = 8
# If the lexicon covers less of a document's distinct terms, out-of-lexicon terms are also used.
_MIN_COVERAGE = 1 / 3


def build_lexicon(
    docs: DataFrame, min_idf: float = math.log(2), max_idf: float = math.log(10_000)
) -> Lookup:
    """Build a ``term`` to ``term_id`` lookup of words in the IDF range, numbered in sorted order.

    IDF is ``ln(rows / rows with the word)`` over all rows, treating null text as empty. The lexicon
    therefore has at most ``exp(max_idf)`` times as many terms as an average document, regardless
    of corpus size. It is broadcast only if its measured size is small.

    Duplicates count as separate rows. By default a word is too common only if it appears in over
    half of the rows, so a duplicate cluster making up a third of the rows keeps its terms.
    """
    term = F.explode(F.array_distinct(words("text"))).alias("term")
    doc_freqs = docs.select(term).groupBy("term").count()
    in_idf_range = F.log(docs.count() / F.col("count")).between(min_idf, max_idf)
    with Scratch() as scratch:
        terms = scratch.store(doc_freqs.where(in_idf_range).select("term"))
        numbered = with_row_number(terms, ["term"], "term_id")
        return Lookup(numbered.selectExpr("term", "int(term_id) AS term_id"), "term")


def fingerprint_documents(
    docs: DataFrame,
    lexicon: Lookup,
    n_signatures: int = 64,
    smallest_share: float = 2**-10,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Return ``doc_id``, the ``keep`` columns and a ``fingerprint`` of each document's full text.

    A fingerprint is ``n_signatures`` signatures of 8 hex digits. The first uses the whole lexicon
    and the last samples ``smallest_share`` of it; a signature with no terms is all zeros. If under
    a third of a document's distinct terms are in the lexicon, signatures with no lexicon term fall
    back to its out-of-lexicon terms. Text with no words, including null or empty text, uses the
    hash of the text itself as its first signature. Identical texts therefore always have identical
    fingerprints and a similarity of 1.

    Rows are deduplicated on id, text and the ``keep`` columns, and a null id is treated like any
    other. Other columns are ignored, and empty input produces empty output.
    """
    if n_signatures < 1 or not 0 < smallest_share <= 1:
        raise ValueError(
            "n_signatures must be positive, and smallest_share must lie in (0, 1]"
        )
    shares = np.geomspace(1, smallest_share, n_signatures)
    text = F.coalesce("text", F.lit(""))
    key_cols = F.struct("doc_id", *keep).alias("row"), F.xxhash64(text).alias("whole")
    rows = docs.select(*key_cols, "text")
    fingerprint_fn = (
        _fingerprint_with_broadcast_join
        if lexicon.is_small
        else _fingerprint_with_shuffle_join
    )
    return fingerprint_fn(rows, lexicon, shares).select("row.*", "fingerprint")


def _fingerprint_with_broadcast_join(
    rows: DataFrame, lexicon: Lookup, shares: np.ndarray
) -> DataFrame:
    """Compute fingerprints using a broadcast join against the lexicon.

    The join keeps each document's terms contiguous, so only fingerprints are shuffled.

    Transferring a row to Python costs several times as much as a term lookup, so each row packs
    several terms, padded with nulls. Only a document's first row carries its key, in ``head``.
    """
    tokenized = rows.select("row", "whole", words("text").alias("terms"))
    starts = f"sequence(0, greatest(array_size(terms) - 1, 0), {_TERMS_PER_ROW})"
    packed = tokenized.selectExpr("*", f"explode_outer({starts}) AS start").selectExpr(
        "if(start = 0, struct(row, whole), NULL) AS head",
        *(f"get(terms, start + {n}) AS term_{n}" for n in range(_TERMS_PER_ROW)),
    )
    for n in range(_TERMS_PER_ROW):
        packed = lexicon.left_join(packed, f"term_{n}", **{f"id_{n}": "term_id"})
    term_ids = F.array(
        *(_term_id_or_hash(f"term_{n}", f"id_{n}") for n in range(_TERMS_PER_ROW))
    )
    packed = packed.select("head", term_ids.alias("terms"))

    def fingerprint_batches(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for table in _rebatch_by_document(batches):
            doc_keys = table["head"].drop_null().combine_chunks()
            fingerprints = _compute_signatures(
                _distinct_terms(table), np.asarray(doc_keys.field("whole")), shares
            )
            yield pa.record_batch({"head": doc_keys, "fingerprint": fingerprints})

    schema = packed.select("head", F.lit("").alias("fingerprint")).schema
    return (
        packed.mapInArrow(fingerprint_batches, schema)
        .select("head.*", "fingerprint")
        .distinct()
    )


def _rebatch_by_document(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Regroup batches into tables that are split only at document boundaries."""
    buffered, n_rows = [], 0
    for batch in batches:
        if n_rows * _TERMS_PER_ROW >= _TERMS_PER_BATCH and batch[
            "head"
        ].null_count < len(batch):
            boundary = batch["head"].is_valid().index(True).as_py()
            yield pa.Table.from_batches([*buffered, batch[:boundary]])
            buffered, n_rows, batch = [], 0, batch[boundary:]
        buffered.append(batch)
        n_rows += len(batch)
    if n_rows:
        yield pa.Table.from_batches(buffered)


def _distinct_terms(table: pa.Table) -> pa.Array:
    """Return each document's sorted distinct terms. A non-null ``head`` starts a new document."""
    is_doc_start = np.asarray(table["head"].is_valid())
    terms = table["terms"].combine_chunks().flatten()
    doc_indices = np.repeat(np.cumsum(is_doc_start) - 1, _TERMS_PER_ROW)[
        np.asarray(terms.is_valid())
    ]
    keys = np.sort((doc_indices << 32) + 2**31 + np.asarray(terms.drop_null()))
    keys = keys[find_run_starts(keys)]
    offsets = np.searchsorted(keys, np.arange(is_doc_start.sum() + 1) << 32)
    return Ragged((keys - 2**31).astype(np.int32), offsets).to_lists()


def _term_id_or_hash(term_col: str = "term", term_id_col: str = "term_id") -> Column:
    """Return the term's id, or if it is not in the lexicon, a hash made negative to avoid ids."""
    return F.coalesce(
        term_id_col, F.when(F.isnotnull(term_col), F.hash(term_col).bitwiseOR(-(2**31)))
    )


def _fingerprint_with_shuffle_join(
    rows: DataFrame, lexicon: Lookup, shares: np.ndarray
) -> DataFrame:
    """Compute fingerprints using a shuffle join, regrouping the terms by document afterwards."""
    term = F.explode_outer(F.array_distinct(words("text"))).alias("term")
    terms = rows.select("row", "whole", term)
    doc_terms = lexicon.left_join(terms, "term", term_id="term_id")
    doc_terms = doc_terms.select("row", "whole", _term_id_or_hash().alias("term_id"))
    doc_terms = doc_terms.groupBy("row", "whole").agg(
        F.sort_array(F.collect_set("term_id")).alias("terms")
    )

    def fingerprint_batches(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = np.asarray(batch["terms"].value_lengths())
            for chunk in slices_by_weight(sizes, _TERMS_PER_BATCH):
                fingerprints = _compute_signatures(
                    batch["terms"][chunk], np.asarray(batch["whole"][chunk]), shares
                )
                yield pa.record_batch(
                    {"row": batch["row"][chunk], "fingerprint": fingerprints}
                )

    schema = doc_terms.select("row", F.lit("").alias("fingerprint")).schema
    return doc_terms.mapInArrow(fingerprint_batches, schema)


def fingerprint_similarity(left: Column | str, right: Column | str) -> Column:
    """Return the fraction of matching signatures, ignoring positions where both are empty."""

    def split_signatures(fingerprint: Column | str) -> Column:
        return F.regexp_extract_all(
            fingerprint, F.lit(f".{{{_SIGNATURE_HEX_DIGITS}}}"), 0
        )

    def compute_match_rate(matches: Column) -> Column:
        return F.size(F.filter(matches, lambda is_match: is_match)) / F.size(matches)

    def compare(a: Column, b: Column) -> Column:
        return F.when((a != _EMPTY_SIGNATURE) | (b != _EMPTY_SIGNATURE), a == b)

    return let(
        F.array_compact(
            F.zip_with(split_signatures(left), split_signatures(right), compare)
        ),
        compute_match_rate,
    )


def _compute_signatures(
    sorted_terms: pa.Array, text_hashes: np.ndarray, shares: np.ndarray
) -> list[str]:
    sizes = np.asarray(sorted_terms.value_lengths())
    rows = np.repeat(np.arange(len(sizes)), sizes)
    terms = np.asarray(sorted_terms.flatten())
    in_lexicon = terms >= 0
    low_coverage = (
        np.bincount(rows[in_lexicon], minlength=len(sizes)) < _MIN_COVERAGE * sizes
    )
    is_fallback = low_coverage[rows] & ~in_lexicon
    signatures = np.zeros((len(sizes), len(shares)), ">u4")
    signatures[sizes == 0, 0] = _truncate_hashes(
        text_hashes[sizes == 0].view(np.uint64)
    )
    for subset_idx, row_indices, n_terms, hashes in _hash_subsets(
        rows[is_fallback], terms[is_fallback], shares
    ):
        # Unrelated documents share common words, so use a single term only if it is the only word.
        is_informative = (n_terms > 1) | (subset_idx == 0)
        signatures[row_indices[is_informative], subset_idx] = hashes[is_informative]
    for subset_idx, row_indices, _, hashes in _hash_subsets(
        rows[in_lexicon], terms[in_lexicon], shares
    ):
        signatures[row_indices, subset_idx] = hashes
    return [row.tobytes().hex() for row in signatures]


def _hash_subsets(
    rows: np.ndarray, terms: np.ndarray, shares: np.ndarray
) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """Yield each random subset's index, the rows with terms in it, their term counts and hashes."""
    unique_terms, terms = np.unique(terms.astype(np.uint32), return_inverse=True)
    for subset_idx, fraction in enumerate(shares):
        term_hashes = mix64(
            unique_terms.astype(np.uint64) + np.uint64((subset_idx + 1) << 32)
        )
        sampled = np.flatnonzero((term_hashes <= fraction * 2.0**64)[terms])
        run_starts = find_run_starts(rows[sampled])
        n_terms = np.diff(run_starts, append=len(sampled))
        positions = concat_ranges(1, n_terms).astype(np.uint64)
        hashes = np.add.reduceat(
            mix64(term_hashes[terms[sampled]] + mix64(positions)), run_starts
        )
        yield subset_idx, rows[sampled[run_starts]], n_terms, _truncate_hashes(hashes)


def _truncate_hashes(hashes: np.ndarray) -> np.ndarray:
    """Reduce hashes to non-zero 32-bit values."""
    return hashes % (2**32 - 1) + 1
