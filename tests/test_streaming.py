"""Tests for streaming jobs with failures, duplicate input and late-arriving data."""

import random

import numpy as np
import pytest
from pytest import approx
from tests.comparing import rows_of
from wordloom.operators.model import init_model
from wordloom.operators.search import directions
from wordloom.streaming.model import OnlineTraining, PairDistanceStream
from wordloom.streaming.vocabulary import VocabularyStream

LINE_SCHEMA = (
    "line_id bigint, file_name string, genre string, written_at timestamp, text string"
)


def make_lines_df(spark, *id_text_pairs):
    return spark.createDataFrame(
        [(n, "f", None, None, text) for n, text in id_text_pairs], LINE_SCHEMA
    )


def make_random_model(spark, n_words):
    return init_model(
        spark.range(n_words).selectExpr("id AS word_id", "'w' || id AS word")
    )


class FailsBeforeCommit(VocabularyStream):
    def absorb(self, rows, tables):
        super().absorb(rows, tables)
        raise RuntimeError("stopped")


class FailsAfterCommit(VocabularyStream):
    def process(self, batch):
        super().process(batch)
        raise RuntimeError("stopped")


def test_output_has_no_duplicates_after_overlapping_batches(spark, tmp_path):
    job = PairDistanceStream(directions(make_random_model(spark, 2)), str(tmp_path))
    output_paths = set()
    for batch_size in range(1, 10):
        request_exprs = (
            "id AS pair_id",
            "now() AS asked_at",
            "'w0' AS word_a",
            "'w1' AS word_b",
        )
        job.process(spark.range(batch_size).selectExpr(*request_exprs))
        assert output_paths < (output_paths := set(tmp_path.glob("answers/*")))
    for table in ("answers", "seen"):
        stored_df = spark.read.parquet(f"{tmp_path}/{table}")
        assert rows_of(stored_df, "pair_id") == [(n,) for n in range(9)]


def test_late_line_writes_only_affected_words_and_cells(spark, tmp_path):
    cells_df = spark.range(1, 500).selectExpr("id AS i", "0L AS j", "3L AS x")
    job = OnlineTraining(cells_df, make_random_model(spark, 500), str(tmp_path))
    job.process(make_lines_df(spark, *((n, f"w{n} w{n + 1}") for n in range(1, 400))))
    rows_before = rows_of(job.result())
    job.process(make_lines_df(spark, (0, "w0 w7 w9")))
    for table, n_rows in (("word_changes", 3), ("cell_counts", 3), ("seen", 1)):
        assert spark.read.parquet(f"{tmp_path}/{table}/save=000002-*").count() == n_rows
    row_pairs = zip(rows_before, rows_of(job.result()), strict=True)
    assert [new[0] for old, new in row_pairs if old != new] == [0, 7, 9]
