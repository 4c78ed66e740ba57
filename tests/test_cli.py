"""End-to-end CLI tests, from raw text files to analogy answers."""

import re
import shutil
from pathlib import Path

import pytest

from tests.comparing import rows_of
from tests.made_up import WORDS
from wordloom.cli import main
from wordloom.queries.catalog import all_queries
from wordloom.sources.matrices import load_matrix
from wordloom.sources.snapshots import latest_snapshot
from wordloom.sources.text_files import read_vectors_text

SMALL_MODEL_ARGS = "--vector-size 3 --iterations 2"

pytestmark = pytest.mark.usefixtures("spark")


def run(command):
    assert main(command.split()) == 0


@pytest.fixture
def text(tmp_path):
    (tmp_path / "old.txt").write_text(f"{' '.join(WORDS[:30])}\n" * 6)
    (tmp_path / "new.txt").write_text(f"{' '.join(WORDS[20:40])}\n" * 6)
    return tmp_path


def test_count_train_resume_evaluate_update_and_export(spark, text, odd_tables, capsys):
    matrix_dir = f"{text}/matrix"
    models_dir = f"{text}/models"
    run(f"count --input {text}/old*.txt --output {matrix_dir} --window-size 2")
    assert [df.count() for df in load_matrix(spark, matrix_dir)] == [30, 30]

    run(f"train --matrix {matrix_dir} --models {models_dir} --run a {SMALL_MODEL_ARGS}")
    warm_start_args = f"--matrix {matrix_dir} --from-models {models_dir} --from-run a {SMALL_MODEL_ARGS}"
    run(f"resume {warm_start_args} --models {models_dir} --run b")
    assert capsys.readouterr().out.count("finished after iteration 2 on 30 cells") == 2

    model_args = (
        f"--dictionary {matrix_dir} --models {models_dir} --run b --vector-size 3"
    )
    run(
        f"evaluate {model_args} --questions {odd_tables}/analogy_questions.parquet --output {text}/out"
    )
    assert spark.read.parquet(f"{text}/out").where("size(top_words) = 10").count() > 30
    run(f"evaluate {model_args} --question ba be bi bo --output {text}/one")
    assert spark.read.parquet(f"{text}/one").first().answerable

    run(
        f"audit --tables {matrix_dir} --models {models_dir} --vector-size 3 --output {text}/rejected"
    )
    assert re.findall(r"(\w)\| +ok\| +30", capsys.readouterr().out) == ["a", "b"]
    compare_args = f"--matrix {matrix_dir} --models {models_dir} --vector-size 3"
    run(f"compare {compare_args} --question ba be bi bo --output {text}/compared")
    a, b = sorted(spark.read.parquet(f"{text}/compared").collect())
    assert (
        a[:3] == ("a", 30, 30)
        and a.mean_shift is None
        and a.n_ranked == b.n_ranked == 1
    )
    assert b.cost < a.cost and b.mean_shift > 0

    assert main(f"export {model_args} --run c --output {text}/none".split()) == 1
    assert "no saved run named c" in capsys.readouterr().err
    run(f"export {model_args} --output {text}/vectors")
    assert len(rows_of(read_vectors_text(spark, f"{text}/vectors", 3))) == 30

    run(f"update {warm_start_args} --input {text}/new.txt --output {text}/updated")
    assert load_matrix(spark, f"{text}/updated/matrix").dictionary.count() == 40
    run(f"merge --matrix {matrix_dir} --input {text}/new.txt --delivery new")
    assert load_matrix(spark, matrix_dir).cells.count() > 30


def test_text_to_answers_skips_finished_stages(text, odd_tables):
    questions_path = f"{odd_tables}/analogy_questions.parquet"
    path_args = (
        f"--input {text}/*.txt --questions {questions_path} --workspace {text}/w"
    )
    command = f"text-to-answers {path_args} {SMALL_MODEL_ARGS}"
    run(f"count --input {text}/*.txt --output {text}/w/matrix")
    matrix_files = sorted(text.glob("w/matrix/**/*"))
    run(command)
    assert sorted(text.glob("w/matrix/**/*")) == matrix_files
    all_files = sorted(text.rglob("*"))
    run(command)
    assert sorted(text.rglob("*")) == all_files
    assert main([*command.split(), "--window-size", "3"]) == 1
    run(f"{command} --seed 1 --run reseeded")
    assert sorted(text.glob("w/matrix/**/*")) == matrix_files
    assert [path.name[:11] for path in text.glob("w/evaluation/answers/*")] == [
        "save=000002"
    ]
    (text / "more.txt").write_text("further words")
    assert main(command.split()) == 1


def test_online_training_resumes_from_saved_model(spark, odd_tables, tmp_path):
    lines = spark.read.parquet(f"{odd_tables}/corpus_lines.parquet")
    warm_start_args = (
        f"--matrix {odd_tables} --from-models {odd_tables} --from-run run3"
    )
    for batch_index, batch_df in enumerate([lines.where("line_id % 2 = 0"), lines]):
        batch_df.write.parquet(f"{tmp_path}/inbox/{batch_index}")
        run(
            f"stream-training {warm_start_args} --inbox {tmp_path}/inbox --state {tmp_path}/state"
        )
    batches = rows_of(latest_snapshot(spark, f"{tmp_path}/state").read("batches"))
    assert [batch_id for batch_id, *_ in batches] == [1, 2]
    assert all(
        n_cells > 0 and cost_after < cost_before
        for _, n_cells, cost_before, cost_after in batches
    )


def test_audit_reports_validation_failures(odd_tables, tmp_path, capsys):
    run(f"audit --tables {odd_tables} --output {tmp_path}")
    stdout = capsys.readouterr().out
    assert "bad_order" in stdout and "bad_bias" in stdout


def test_export_rejects_unknown_run(odd_tables, tmp_path, capsys):
    model_args = f"--dictionary {odd_tables} --models {odd_tables} --run run7"
    assert main(f"export {model_args} --output {tmp_path}/vectors".split()) == 1
    assert "run run7 has no sound vector" in capsys.readouterr().err


def test_prints_builtin_query_result(odd_tables, capsys):
    run(f"query matrix_stats --tables {odd_tables}")
    assert "vocab_size" in capsys.readouterr().out


def test_every_builtin_query_is_documented():
    query_docs = (Path(__file__).parents[1] / "docs/queries.md").read_text()
    assert [name for name in all_queries() if f"| `{name}` |" not in query_docs] == []


def test_missing_input_prints_one_line_error(tmp_path, capsys):
    assert main(f"train --matrix {tmp_path} --models {tmp_path} --run a".split()) == 1
    assert capsys.readouterr().err.startswith(f"wordloom: {tmp_path} holds neither")
