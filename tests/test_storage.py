"""Tests for text file I/O, schema validation, and atomic, retry-safe writes."""

from collections import defaultdict

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tests.comparing import get_executed_plan, rows_of
from wordloom import SchemaError, StorageError
from wordloom.jobs.audits import (
    REJECTED_CELLS,
    REJECTED_RECORDS,
    audit_matrix,
    audit_models,
)
from wordloom.schemas import Matrix
from wordloom.sources import snapshots, text_files
from wordloom.sources.matrices import (
    load_genres,
    load_matrix,
    save_genre_matrices,
    save_matrix,
)
from wordloom.sources.models import upsert_records
from wordloom.sources.snapshots import latest_snapshot
from wordloom.sources.tables import read_table

SPARK_EXCEPTIONS = (PySparkException, Py4JJavaError)


def make_small_matrix(spark, x=1):
    dictionary_df = spark.sql("FROM VALUES (0L, 'aa'), (5L, 'bb') AS t(word_id, word)")
    return Matrix(dictionary_df, spark.sql(f"SELECT 5L AS i, 0L AS j, {x}L AS x"))


def test_read_corpus_preserves_line_order_across_splits(spark, tmp_path):
    line_endings = {"a+b %.txt": "\r\n", "b.txt": "\n", "c.txt": "\r"}
    lines = {
        name: [f"{name} {n}" * (n % 3) for n in range(200 * len(name))]
        for name in line_endings
    }
    for name, line_ending in line_endings.items():
        (tmp_path / name).write_bytes(
            "".join(line + line_ending for line in lines[name]).encode()
        )
    (tmp_path / "other.csv").write_text("not matched")
    small_split_session = spark.newSession()
    small_split_session.conf.set("spark.sql.files.maxPartitionBytes", "3000")
    small_split_session.conf.set("spark.sql.files.openCostInBytes", "1")
    expected = [
        (name, n, line) for name in line_endings for n, line in enumerate(lines[name])
    ]
    corpus_df = text_files.read_corpus(small_split_session, f"{tmp_path}/*.txt")
    assert rows_of(corpus_df) == [
        (position, *line) for position, line in enumerate(expected)
    ]


def test_same_named_files_are_kept_distinct_and_ordered_by_path(spark, tmp_path):
    names = ["a/1.txt", "b b/1.txt", "c/0.txt", "c/1.txt"]
    for name in names:
        (tmp_path / name).parent.mkdir(exist_ok=True)
        (tmp_path / name).write_text(f"{name}\n")
    for pattern in (f"{tmp_path}/*/*.txt", tmp_path.as_uri()):
        corpus_df = text_files.read_corpus(spark, pattern)
        assert rows_of(corpus_df) == [
            (n, name, 0, name) for n, name in enumerate(names)
        ]
    assert (
        text_files.read_corpus(spark, f"{tmp_path}/a/1.txt").first().file_name
        == "1.txt"
    )


def test_skewed_file_is_written_by_multiple_tasks(spark, tmp_path):
    lines_df = spark.range(6000).selectExpr(
        "id AS line_id",
        "if(id % 9 = 0, 'small', 'large') AS file_name",
        "string(id) AS text",
    )
    corpus_df = text_files.read_corpus(
        spark, text_files.write_text_files(lines_df, f"{tmp_path}/text")
    )
    for name in ("small", "large"):
        expected = [str(n) for n in range(6000) if (n % 9 == 0) == (name == "small")]
        part_files = sorted(tmp_path.glob(f"text/file=@{name}/*.txt"))
        assert "".join(part.read_text() for part in part_files) == "".join(
            f"{n}\n" for n in expected
        )
        file_df = corpus_df.where(F.col("file_name") == name)
        assert rows_of(file_df, "line_no", "line") == list(enumerate(expected))
    assert len(part_files) > 1


def test_vector_text_format_round_trips_exactly(spark, tmp_path):
    valid_rows = [
        ("\ufeffmark", [0.1 + 0.2, 5e-324]),
        ("tab\tbed", [-1.7976931348623157e308, 2e-3]),
    ]
    unwritable_rows = [(word, [1.0, 2.0]) for word in ("", "a b", "a\nb", "a\r")]
    vectors_df = spark.createDataFrame(
        valid_rows + unwritable_rows, "word string, vector array<double>"
    )
    text_files.write_vectors_text(vectors_df, f"{tmp_path}/vectors")
    assert rows_of(
        text_files.read_vectors_text(spark, f"{tmp_path}/vectors", 2)
    ) == sorted(valid_rows)


# These malformed lines are synthetic test data.
@pytest.mark.parametrize(
    "line", ["word 1", "word 1 2 3", "word 1 two", "word 1 NaN", " 1 2", ""]
)
def test_malformed_vector_line_fails_job(spark, tmp_path, line):
    (tmp_path / "vectors.txt").write_text(f"fine 1 2\n{line}\n")
    with pytest.raises(SPARK_EXCEPTIONS, match="expected a word and 2 numbers"):
        text_files.read_vectors_text(spark, str(tmp_path), 2).collect()


def test_schema_error_lists_all_mismatches(spark, tmp_path):
    spark.sql("SELECT 1L AS i, 'seven' AS x").write.parquet(
        f"{tmp_path}/cooc_cells.parquet"
    )
    with pytest.raises(
        SchemaError, match="no column j; column x is string, not bigint"
    ):
        read_table(spark, str(tmp_path), "cooc_cells")
    with pytest.raises(StorageError, match="word_keys"):
        load_matrix(spark, str(tmp_path))


def test_previous_snapshot_is_kept_until_save_succeeds(spark, tmp_path):
    original = save_matrix(make_small_matrix(spark), str(tmp_path))
    failing_df = original.cells.withColumn("x", F.expr("x div (j * 0)"))
    with pytest.raises(SPARK_EXCEPTIONS):
        save_matrix(Matrix(original.dictionary.limit(1), failing_df), str(tmp_path))
    assert list(map(rows_of, load_matrix(spark, str(tmp_path)))) == list(
        map(rows_of, original)
    )
    assert spark.read.parquet(f"{tmp_path}/word_keys").count() == 2
    save_matrix(make_small_matrix(spark, x=9), str(tmp_path))
    assert rows_of(load_matrix(spark, str(tmp_path)).cells) == [(5, 0, 9)]
    assert rows_of(spark.read.parquet(f"{tmp_path}/cooc_cells"), "i", "j", "x") == [
        (5, 0, 9)
    ]
    assert rows_of(spark.read.parquet(f"{tmp_path}/word_keys"), "word") == [
        ("aa",),
        ("bb",),
    ]


def test_save_only_deletes_files_written_by_current_process(
    spark, tmp_path, monkeypatch
):
    with monkeypatch.context() as other_process_patch:
        other_process_patch.setattr(snapshots, "_own_parts", defaultdict(list))
        save_matrix(make_small_matrix(spark), str(tmp_path))
    other_process_dirs = sorted(map(str, tmp_path.glob("*/save=*")))
    (tmp_path / "cooc_cells/notes.txt").write_text("mine")
    for x in (2, 3):
        save_matrix(make_small_matrix(spark, x), str(tmp_path))
    assert (
        latest_snapshot(spark, str(tmp_path)).obsolete_folders()
        == other_process_dirs
        != []
    )
    assert (tmp_path / "cooc_cells/notes.txt").read_text() == "mine"
    assert rows_of(load_matrix(spark, str(tmp_path)).cells) == [(5, 0, 3)]


def test_conflicting_commit_is_rejected(spark, tmp_path):
    snapshot = latest_snapshot(spark, str(tmp_path))
    with snapshot.revise(writer=1):
        pass
    with pytest.raises(StorageError, match="another job"), snapshot.revise(writer=2):
        pass
    assert latest_snapshot(spark, str(tmp_path)).notes == {"writer": 1}


def test_appended_parts_are_compacted(spark, tmp_path):
    for version in range(1, 19):
        with latest_snapshot(spark, str(tmp_path)).revise() as draft:
            assert draft.version == version
            batch_df = spark.sql(f"SELECT {version}L AS n")
            draft.add("sums", batch_df, lambda df: df.selectExpr("sum(n) AS n"))
    assert rows_of(draft.read("sums")) == [
        (17,),
        (18,),
        (sum(range(9)),),
        (sum(range(9, 17)),),
    ]


def test_upsert_does_not_overwrite_newer_run(spark, tmp_path):
    schema = "word_id bigint, word string, run_name string, vector array<double>, bias double"
    newer_records = [(0, "aa", "run2", [2.0], 2.0)]
    older_records = [(0, "aa", "run1", [1.0], 1.0), (5, "bb", "run1", [1.5], 1.5)]
    for records in (newer_records, older_records, older_records):
        current_df = upsert_records(
            spark.createDataFrame(records, schema), str(tmp_path)
        )
    assert rows_of(current_df) == [newer_records[0], older_records[1]]


def test_load_genres_reads_only_requested_partitions(spark, tmp_path):
    rows = [(genre, 5, 0, 10**n) for n, genre in enumerate([None, "", "a/é", "A/é"])]
    cells_df = spark.createDataFrame(rows, "genre string, i bigint, j bigint, x bigint")
    save_genre_matrices(
        Matrix(make_small_matrix(spark).dictionary, cells_df), str(tmp_path)
    )
    for genres, x in (([None], 1), ([""], 10), (["a/é", None], 101)):
        loaded_df = load_genres(spark, str(tmp_path), genres).cells
        assert rows_of(loaded_df) == [(5, 0, x)]
        assert "PartitionFilters: []" not in get_executed_plan(loaded_df)


@pytest.mark.parametrize(
    ("audit", "table", "n_faults"),
    [(audit_matrix, REJECTED_CELLS, 3), (audit_models, REJECTED_RECORDS, 4)],
)
def test_invalid_rows_are_quarantined(
    spark, odd_tables, tmp_path, audit, table, n_faults
):
    error_statuses = rows_of(
        audit(spark, odd_tables, str(tmp_path)).where("status != 'ok'"), "status"
    )
    assert len(set(error_statuses)) == n_faults
    assert (
        rows_of(latest_snapshot(spark, str(tmp_path)).read(table), "status")
        == error_statuses
    )
