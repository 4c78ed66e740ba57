"""Tests for shuffle file cleanup after sorting a corpus."""

from threading import current_thread, main_thread

from pyspark import RDD

from tests.comparing import rows_of
from wordloom.operators.tokens import build_corpus_from_lines


def test_corpus_cleans_up_shuffle_files_and_remains_readable(spark, monkeypatch):
    cleaned_shuffle_counts = []
    original_cleanup = RDD.cleanShuffleDependencies

    def cleanup_spy(rdd):
        if current_thread() is main_thread():
            cleaned_shuffle_counts.append(
                rdd.toDebugString().decode().count("ShuffledRowRDD")
            )
        original_cleanup(rdd, blocking=True)

    monkeypatch.setattr(RDD, "cleanShuffleDependencies", cleanup_spy)
    lines = spark.range(6).selectExpr(
        "id % 3 AS line_id", "'a' AS file_name", "'x y' AS text"
    )
    corpus = build_corpus_from_lines(lines)
    assert cleaned_shuffle_counts == [2]
    assert rows_of(corpus.tokens, "position", "token") == list(enumerate("xyxyxy"))
