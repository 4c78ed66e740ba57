"""Schemas of the tables shared between jobs."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame

from wordloom.errors import SchemaError

TABLE_SCHEMAS = {
    "corpus_lines": {
        "line_id": "bigint",
        "file_name": "string",
        "genre": "string",
        "written_at": "timestamp",
        "text": "string",
    },
    "documents": {"doc_id": "bigint", "text": "string"},
    "word_keys": {"word_id": "bigint", "word": "string"},
    "cooc_cells": {"i": "bigint", "j": "bigint", "x": "bigint"},
    "word_vectors": {
        "word_id": "bigint",
        "run_name": "string",
        "vector": "array<double>",
    },
    "word_biases": {"word_id": "bigint", "run_name": "string", "bias": "double"},
    "model": {
        "word_id": "bigint",
        "word": "string",
        "vector": "array<double>",
        "bias": "double",
    },
    "analogy_questions": {
        "question_id": "bigint",
        "category": "string",
        "word_a": "string",
        "word_b": "string",
        "word_c": "string",
        "expected": "string",
    },
    "word_pairs": {
        "pair_id": "bigint",
        "word_a": "string",
        "word_b": "string",
        "rating": "double",
        "asked_at": "timestamp",
    },
}


class Matrix(NamedTuple):
    """A sparse symmetric co-occurrence matrix.

    ``dictionary`` has columns ``word_id`` and ``word``. ``cells`` has one row per word pair, with
    the larger ID in ``i``, the smaller in ``j`` and the count in ``x``.
    """

    dictionary: DataFrame
    cells: DataFrame


def validate_schema(df: DataFrame, table_name: str, source_path: str) -> DataFrame:
    """Return ``df`` unchanged, or raise ``SchemaError`` listing missing or mistyped columns."""
    actual_types = dict(df.dtypes)
    errors = [
        (
            f"column {name} is {actual_types[name]}, not {expected_type}"
            if name in actual_types
            else f"no column {name}"
        )
        for name, expected_type in TABLE_SCHEMAS[table_name].items()
        if actual_types.get(name) != expected_type
    ]
    if errors:
        raise SchemaError(f"{table_name} at {source_path}: {'; '.join(errors)}")
    return df
