"""Tokenization and corpus construction."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from wordloom.functions.text import normalize_tokens
from wordloom.plans.ordering import ROW_IN_RANGE_SQL, range_offsets, sort_into_ranges
from wordloom.plans.parallel import task_count
from wordloom.plans.scratch import Scratch

LINES_PER_RANGE = 2**18
MAX_SORTED_DUPLICATES = 1000

_TOKENS_SQL = "split(text, ' ')"


@dataclass(frozen=True)
class Corpus:
    """Texts as one token sequence: ``tokens`` has a ``position`` from 0 to ``n_tokens - 1``."""

    tokens: DataFrame
    n_tokens: int


def deduplicate_lines(lines: DataFrame, *columns: str) -> DataFrame:
    """Return ``line_id``, ``text`` and ``columns`` for each line, with duplicates removed.

    Duplicates of a line are identical in all columns. ``distinct`` also deduplicates before the
    shuffle, so a heavily duplicated line does not cause skew.
    """
    return lines.select("line_id", *columns, "text").distinct()


def tokenize(texts: DataFrame, keep_empty: bool = False) -> DataFrame:
    """Explode ``text`` into one row per lower-case ``token``, with its zero-based ``pos``.

    With ``keep_empty``, a text without tokens is kept as one row in which both are null.
    """
    other_cols = [column for column in texts.columns if column != "text"]
    explode_fn = "posexplode_outer" if keep_empty else "posexplode"
    normalized = texts.withColumn("text", normalize_tokens("text"))
    return normalized.selectExpr(
        *other_cols, f"{explode_fn}({_TOKENS_SQL}) AS (pos, token)"
    )


def build_corpus(
    texts: DataFrame, order_by: Sequence[str], keep: Sequence[str] = ()
) -> Corpus:
    """Concatenate texts, sorted by ``order_by``, into one token sequence with the ``keep`` columns.

    Whole texts are sorted rather than tokens, and token positions are derived from the read order.
    Each intermediate shuffle is a full copy of the text and is released once the sorted result is
    materialized.
    """
    return _build_ordered_corpus(texts, order_by, keep)


def build_corpus_from_lines(lines: DataFrame, keep: Sequence[str] = ()) -> Corpus:
    """Build a corpus from deduplicated lines, ordered by ``file_name`` and then ``line_id``.

    Duplicates are dropped during the sort, so the text is shuffled only once. They are dropped in
    a separate step beforehand only if a line has enough duplicates to cause skew.
    """
    order_by = ["file_name", "line_id"]
    extra_cols = [column for column in keep if column not in order_by]
    line_counts = lines.groupBy("line_id").count()
    n_rows, max_duplicates = line_counts.selectExpr(
        "coalesce(sum(count), 0)", "max(count)"
    ).first()
    # Small ranges sort in memory. For small inputs, defer to Spark, which may use fewer ranges.
    target_ranges = n_rows // LINES_PER_RANGE
    n_ranges = target_ranges if target_ranges > task_count(lines.sparkSession) else None
    if n_rows and max_duplicates > MAX_SORTED_DUPLICATES:
        return _build_ordered_corpus(
            deduplicate_lines(lines, "file_name", *extra_cols), order_by, keep, n_ranges
        )
    return _build_ordered_corpus(
        lines.select(*order_by, *extra_cols, "text"),
        order_by,
        keep,
        n_ranges,
        distinct=True,
    )


def _build_ordered_corpus(
    texts: DataFrame,
    order_by: Sequence[str],
    keep: Sequence[str],
    n_ranges: int | None = None,
    distinct: bool = False,
) -> Corpus:
    columns = [*keep, normalize_tokens("text").alias("text")]
    sorted_texts = sort_into_ranges(
        texts, order_by, columns, Scratch().materialize, n_ranges, distinct
    )
    [(offset_sql, n_tokens)] = range_offsets(
        sorted_texts, [f"array_size({_TOKENS_SQL})"]
    )
    tokens = sorted_texts.selectExpr("*", f"posexplode({_TOKENS_SQL}) AS (pos, token)")
    position_sql = f"{offset_sql} + {ROW_IN_RANGE_SQL} AS position"
    return Corpus(tokens.selectExpr(*keep, "pos", position_sql, "token"), n_tokens)
