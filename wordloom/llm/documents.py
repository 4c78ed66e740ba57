"""Shared helpers for document tables, which have ``doc_id``, ``text`` and any other columns."""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def deduplicate_by_doc_id(docs: DataFrame) -> DataFrame:
    """Return one row per ``doc_id``, preserving all columns.

    Rows with a null id are dropped. Among rows that share an id, the one whose text sorts last is
    kept. If the ids are already unique and non-null, the data is returned unchanged, at the cost of
    scanning that column.
    """
    duplicate_ids = docs.groupBy("doc_id").agg(F.count("*").alias("n")).where("n > 1")
    valid_docs = docs.where(F.col("doc_id").isNotNull())
    if duplicate_ids.count() == 0:
        return valid_docs
    rank_col = _unique_column_name()
    window = Window.partitionBy("doc_id").orderBy(
        F.desc("text"), F.to_json(F.struct("*"))
    )
    ranked = valid_docs.withColumn(rank_col, F.row_number().over(window))
    return ranked.where(F.col(rank_col) == 1).drop(rank_col)


def select_texts(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, replacing null text with an empty string."""
    return docs.selectExpr("bigint(doc_id) AS doc_id", "coalesce(text, '') AS text")


def join_doc_results(
    docs: DataFrame, results: DataFrame, how: str = "left"
) -> DataFrame:
    """Join per-document results to the documents on ``doc_id``.

    Results grow with the corpus, and their compressed size is a poor estimate of their size in
    memory, so they are never broadcast.
    """
    return docs.join(results.hint("merge"), "doc_id", how)


def apply_text_edits(
    docs: DataFrame, edits: DataFrame, edit_fn: Callable[[Column, Column], Column]
) -> DataFrame:
    """Replace each document's text with ``edit_fn(text, edit)`` and update ``n_chars`` if present.

    ``edit`` is the document's row of ``edits`` as a struct, or null. Null text stays null.
    """
    edit_col = _unique_column_name()
    joined = join_doc_results(
        docs, edits.select("doc_id", F.struct("*").alias(edit_col))
    )
    text = F.col("text")
    updated = joined.withColumn(
        "text", F.when(text.isNotNull(), edit_fn(text, F.col(edit_col)))
    )
    if "n_chars" in docs.columns:
        length = F.length(text).cast(docs.schema["n_chars"].dataType)
        updated = updated.withColumn("n_chars", F.coalesce(length, "n_chars"))
    return updated.select(
        *("`" + name.replace("`", "``") + "`" for name in docs.columns)
    )


def words(text: Column | str) -> Column:
    """Tokenize text into lowercase runs of letters and digits."""
    word_char = r"[\p{L}\p{M}\p{N}]"
    # [a-z]* does not change the matches, but skips the Unicode category lookup for most letters.
    return F.regexp_extract_all(
        F.lower(text), F.lit(f"{word_char}[a-z]*{word_char}*"), 0
    )


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once however often ``body`` references it."""
    return F.transform(F.array(value), lambda x: body(x))[0]


def _unique_column_name() -> str:
    return f"_{uuid.uuid4().hex}"
