"""Licence detection by matching digests of normalised text.

Copies of a licence differ in case, line breaks, punctuation, comment markers, list numbers,
copyright lines and a few spellings. Normalisation removes these differences, so each reference text
has one digest and a scan is a hash join. Its cost does not depend on the number of reference texts,
and text that differs from a licence by even one word does not match.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wordloom.llm.documents import deduplicate_by_doc_id, let, select_texts
from wordloom.llm.license_texts import get_common_licenses
from wordloom.plans.lookup import Lookup

# Spellings that are equivalent in a licence, as they appear after removing spaces and hyphens.
EQUIVALENT_SPELLINGS = {
    "acknowledgement": "acknowledgment",
    "analyse": "analyze",
    "authoris": "authoriz",
    "behaviour": "behavior",
    "centre": "center",
    "copyrightowner": "copyrightholder",
    "favour": "favor",
    "fulfill": "fulfil",
    "https": "http",
    "judgement": "judgment",
    "licenc": "licens",
    "organis": "organiz",
    "programme": "program",
    "recognis": "recogniz",
    "utilis": "utiliz",
    "whilst": "while",
}

# The copyright and list number patterns match after a newline and any comment markers. A line such
# as "copyright notice and this permission notice" is licence text, so a copyright line must have a
# copyright symbol, a year or a bracket.
_LINE_START_PATTERN = r"\n[^\p{L}\p{N}\n(©]*+"
_COPYRIGHT_LINE_PATTERN = (
    r"(?:copyright[ \t:]*+(?:\(c\)|[©\[<{]|\d{4})|(?:\(c\)|©)[ \t]*+\d{4})"
)
_LIST_NUMBER_PATTERN = r"(?:\d{1,2}\.|\(?(?:\d{1,2}|[a-z])\))[ \t]"
_ALL_RIGHTS_RESERVED = "allrightsreserved"
_PREFIX_CHARS = 12
_PREFIX_SLOTS = 2**16


def scan_licenses(
    docs: DataFrame, known_licenses: DataFrame | None = None
) -> DataFrame:
    """Return each document's sorted ``licenses`` and its ``whole_text_license``, if any.

    The full text is looked up, along with each complete line, paragraph and run of paragraphs, so
    licences, headers and notices embedded in other text are detected. Matches in the middle of a
    line are not. ``known_licenses`` has a ``license_id`` and ``text`` per reference text and
    defaults to ``get_common_licenses``; it is broadcast only if its measured size is small. If a
    reference text maps to several ids, all are listed, and the first is the ``whole_text_license``.

    Null and empty texts match nothing, and long texts are not truncated. Other columns are ignored,
    and empty input produces empty output. Rows with a null or duplicate ``doc_id`` are handled by
    ``documents.deduplicate_by_doc_id``.
    """
    if known_licenses is None:
        schema = "license_id string, text string"
        known_licenses = docs.sparkSession.createDataFrame(
            get_common_licenses(), schema
        )
    normalized = known_licenses.dropna(subset="license_id").select(
        "license_id", _concat_lines(_normalize_lines(F.col("text"))).alias("form")
    )
    by_digest = normalized.where("form != ''").groupBy(
        _digest(F.col("form")).alias("digest")
    )
    by_digest = Lookup(
        by_digest.agg(
            F.expr("to_json(sort_array(collect_set(license_id))) AS ids"),
            F.expr("max(octet_length(form)) AS n_bytes"),
        ),
        "digest",
    )
    # Spelling normalisation never halves a text, so candidates over twice this size cannot match.
    max_license_bytes = by_digest.table.select(F.max("n_bytes")).first()[0] or 0
    # These sets are bounded by the slot count and the longest reference text, not the row count.
    canonical = _spelled(F.col("form"))
    agg_exprs = F.collect_set(_prefix_slot(canonical)), F.collect_set(
        F.length(canonical)
    )
    prefix_slots, lengths = normalized.agg(*agg_exprs).first()

    def compute_digests(lines: Column) -> Column:
        run_digests = let(
            _split_paragraphs(lines),
            lambda paragraphs: _paragraph_run_digests(
                paragraphs, prefix_slots, lengths
            ),
        )
        return F.concat(
            _candidate_digests(lines, 2 * max_license_bytes + 64), run_digests
        )

    candidates = let(_normalize_lines(F.col("text")), compute_digests)
    candidates = select_texts(deduplicate_by_doc_id(docs)).select(
        "doc_id", F.posexplode(candidates).alias("part", "digest")
    )
    joined = by_digest.left_join(candidates, "digest", ids="ids")
    ids_expr = "from_json(ids, 'array<string>')"
    return joined.groupBy("doc_id").agg(
        F.expr(
            f"sort_array(array_distinct(flatten(collect_set({ids_expr})))) AS licenses"
        ),
        F.expr(f"min(if(part = 0, {ids_expr}[0], NULL)) AS whole_text_license"),
    )


def _normalize_lines(text: Column) -> Column:
    """Reduce each line to lowercase letters and digits, dropping copyright lines and list numbers.

    A trailing "all rights reserved" on a copyright line is preserved. A line of comment markers
    keeps a NUL placeholder and only blank lines become empty, so a comment block remains one
    paragraph.
    """
    lines = F.concat(F.lit("\n"), F.replace(F.lower(text), F.lit("&"), F.lit("and")))
    holder_pattern = r"[^\n]*?(?=all rights reserved|\n|\z)"
    ignore_pattern = f"{_LINE_START_PATTERN}(?:{_COPYRIGHT_LINE_PATTERN}{holder_pattern}|{_LIST_NUMBER_PATTERN})"
    lines = F.regexp_replace(lines, ignore_pattern, "\n#")
    marked = F.regexp_replace(lines, r"\n(?=[ \t]*+[^\s\p{L}\p{N}])", "\n\0")
    return F.regexp_replace(marked, r"[^\p{L}\p{N}\n\x00]++", "")


def _concat_lines(lines: Column) -> Column:
    return F.replace(F.replace(lines, F.lit("\n")), F.lit("\0"))


def _candidate_digests(lines: Column, max_bytes: int) -> Column:
    """Return digests of the full text, then its paragraphs and lines; null if over ``max_bytes``."""
    parts = F.concat(F.array(lines), F.split(lines, "\n\n"), F.split(lines, "\n"))
    candidates = F.array_distinct(F.transform(parts, lambda part: _concat_lines(part)))
    return F.transform(
        candidates,
        lambda text: F.when(F.octet_length(text) <= max_bytes, _digest(text)),
    )


def _split_paragraphs(lines: Column) -> Column:
    paragraphs = F.transform(
        F.split(lines, "\n\n"), lambda part: _spelled(_concat_lines(part))
    )
    return F.array_remove(paragraphs, "")


def _paragraph_run_digests(
    paragraphs: Column, prefix_slots: list[int], lengths: list[int]
) -> Column:
    """Return digests of consecutive paragraph runs with a known prefix slot and a known length."""
    initial = F.expr("named_struct('length', 0, 'known', cast(array() AS array<int>))")

    def accumulate_lengths(acc: Column, paragraph: Column) -> Column:
        length = acc["length"] + F.length(paragraph)
        matched_lengths = acc["known"]
        matched_lengths = F.when(
            length.isin(lengths), F.concat(matched_lengths, F.array(length))
        ).otherwise(matched_lengths)
        return F.struct(length.alias("length"), matched_lengths.alias("known"))

    def hash_runs_from(paragraph: Column, index: Column) -> Column:
        # Paragraphs are non-empty, so a match cannot span more paragraphs than it has characters.
        remaining = F.slice(paragraphs, index + 1, max(lengths, default=0))
        matched_lengths = F.aggregate(remaining, initial, accumulate_lengths)["known"]
        digests = F.transform(
            matched_lengths,
            lambda n: F.sha2(F.left(F.array_join(remaining, ""), n), 256),
        )
        return F.when(_prefix_slot(paragraph).isin(prefix_slots), digests)

    return F.flatten(F.array_compact(F.transform(paragraphs, hash_runs_from)))


def _prefix_slot(canonical: Column) -> Column:
    return F.pmod(
        F.hash(F.substring(canonical, 1, _PREFIX_CHARS)), F.lit(_PREFIX_SLOTS)
    )


def _digest(text: Column) -> Column:
    """Return the SHA-256 digest of the text after normalising its spelling.

    "All rights reserved" is dropped as part of a copyright line unless it is the entire text.
    """
    return F.sha2(
        F.when(text == _ALL_RIGHTS_RESERVED, text).otherwise(_spelled(text)), 256
    )


def _spelled(text: Column) -> Column:
    return reduce(
        lambda acc, pair: F.replace(acc, *map(F.lit, pair)),
        [(_ALL_RIGHTS_RESERVED, ""), *EQUIVALENT_SPELLINGS.items()],
        text,
    )
