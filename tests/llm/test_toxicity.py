import random

import numpy as np
import pytest

from tests.llm.corpora import EDGE_CASE_TEXTS, generate_text, table, make_dirty_docs
from wordloom.llm import queries, toxicity
from wordloom.llm.toxicity import (
    SeverityModel,
    fit_severity,
    remove_toxic,
    score_toxicity,
)

# Synthetic insults, keyed by severity grade.
INSULTS_BY_SEVERITY = {0: [], 1: ["grumple", "grumples"], 3: ["zarkface", "zarkfaces"]}
MODEL = SeverityModel({"zarkfac": 2.0, "grumple ": 1.0}, (2.0, 5.0), (0.0, 1.0, 3.0))


def make_labels_df(spark, rows):
    return spark.createDataFrame(list(rows), "doc_id bigint, toxic int")


def test_classifies_held_out_documents(spark, larger_tables):
    docs = queries.read_documents(spark, larger_tables)
    labels_df = spark.read.parquet(f"{larger_tables}/labels.parquet")
    model = fit_severity(docs, labels_df.where("doc_id % 3 != 0"))
    held_out_df = labels_df.where("doc_id % 3 = 0").selectExpr(
        "doc_id", "toxic = 1 AS truth"
    )
    rows = score_toxicity(docs, model).join(held_out_df, "doc_id").collect()
    assert np.mean([row.toxic for row in rows if row.truth]) >= 0.7
    assert np.mean([row.toxic for row in rows if not row.truth]) <= 0.02


def test_query_scores_every_document(spark, sample_tables, sample_texts):
    rows = queries.toxicity_scores(spark, sample_tables).collect()
    assert sorted(row.doc_id for row in rows) == sorted(sample_texts)
    assert all(
        0 <= row.severity <= 1 and row.toxic == (row.severity > 0.5) for row in rows
    )


def test_fits_three_ordinal_grades_with_shared_weights(spark):
    rng = random.Random(0)
    grades = {n: (0, 1, 3)[n % 3] for n in range(450)}
    texts = {
        n: " ".join(
            [
                generate_text(n, 60),
                *(rng.choices(INSULTS_BY_SEVERITY[grade], k=2) if grade else []),
            ]
        )
        for n, grade in grades.items()
    }
    docs = table(spark, texts)
    labels = [*list(grades.items())[:390], (0, None), (2, 0), (None, 3), (999, 3)]
    model = fit_severity(docs, make_labels_df(spark, labels), max_rows=300)
    assert model.grades == (0, 1, 3) and model.thresholds[0] < model.thresholds[1]
    for row in score_toxicity(docs.where("doc_id >= 390"), model).collect():
        assert abs(row.severity - grades[row.doc_id]) < 0.5
        assert row.toxic == (grades[row.doc_id] > 0)


def test_fit_recovers_true_parameters():
    rng = np.random.default_rng(0)
    dense = rng.random((8000, 3)) * (rng.random((8000, 3)) < 0.5)
    ranks = np.searchsorted(
        [0.5, 2.0, 2.5], dense @ [3.0, 1.0, 0.0] + rng.logistic(size=8000)
    )
    rows, features = np.nonzero(dense)
    fitted = toxicity._maximise_likelihood(
        rows, features, dense[rows, features], ranks, 3, 0, 500
    )
    assert np.concatenate(fitted) == pytest.approx(
        [3.0, 1.0, 0.0, 0.5, 2.0, 2.5], abs=0.15
    )


def test_severity_is_expected_value_of_grade(spark):
    texts = dict(enumerate(EDGE_CASE_TEXTS)) | {
        -1: "Zarkfaces, ZARKFACE! grumple grumples"
    }
    texts[-2] = generate_text(0, 50_000) + " zarkface" * 2000
    scores = dict.fromkeys(texts, 0.0)
    scores[-1] = 2 * np.sqrt(2 * 300 / 54) + np.sqrt(300 / 54)
    scores[-2] = 2 * np.sqrt(2000 * 300 / 52_050)
    expected = {
        n: 1 / (1 + np.exp(2 - s)) + 2 / (1 + np.exp(5 - s)) for n, s in scores.items()
    }
    rows = score_toxicity(table(spark, texts), MODEL).collect()
    assert {row.doc_id: row.severity for row in rows} == pytest.approx(expected)


def test_dirty_rows_pass_through_unchanged(spark):
    docs = make_dirty_docs(spark)
    assert remove_toxic(docs, MODEL).collect() == docs.collect()


@pytest.mark.parametrize(
    "known", [[], [(1, 1), (2, 1)], [(1, 0), (2, 1), (2**63 - 1, 0)]]
)
def test_insufficient_labels_remove_at_most_one_document(spark, known):
    docs = make_dirty_docs(spark)
    assert (
        remove_toxic(docs, fit_severity(docs, make_labels_df(spark, known))).count()
        >= docs.count() - 1
    )
