import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.llm import brute_force
from tests.llm.corpora import EDGE_CASE_TEXTS, generate_text, table, make_dirty_docs
from wordloom.llm.queries import WORD_TOKENIZER
from wordloom.plans.scratch import store

TOXIC_DOC_IDS = range(0, 120, 6)


@pytest.fixture(scope="module")
def texts():
    # "zarkface" is an invented word that stands in for toxic language.
    corpus = {
        n: generate_text(n, 80, 50_000) + " zarkface zarkface" * (n in TOXIC_DOC_IDS)
        for n in range(120)
    }
    corpus[200] = corpus[1]
    corpus[201] = f"{generate_text(201, 50)}\n{corpus[2]} once more"
    corpus[202] = corpus[3].replace(" ", "\n", 30)
    corpus[203] = (
        f"{generate_text(203, 90)} {corpus[4][:400]} {generate_text(204, 9000)}"
    )
    return corpus | dict(enumerate(EDGE_CASE_TEXTS, 300))


@pytest.fixture(scope="module")
def folder(texts, tmp_path_factory):
    path = tmp_path_factory.mktemp("corpus")
    labels = {
        "doc_id": range(90),
        "toxic": [int(n in TOXIC_DOC_IDS) for n in range(90)],
    }
    documents = {"doc_id": list(texts), "text": list(texts.values())}
    pq.write_table(pa.table(documents), path / "documents.parquet")
    pq.write_table(pa.table(labels), path / "labels.parquet")
    return str(path)


def test_end_to_end_pipeline_matches_brute_force(spark, folder, texts):
    non_toxic = {n: text for n, text in texts.items() if n not in TOXIC_DOC_IDS}
    line_deduped = brute_force.without_similar_lines(non_toxic, 0.8)
    roots = brute_force.hamming_components(
        {n: brute_force.simhash(t) for n, t in line_deduped.items()}, 4
    )
    span_deduped = brute_force.find_repeated_spans(
        {n: line_deduped[n] for n in set(roots.values())}, 50
    )
    assert (
        span_deduped[203][0]
        and len(span_deduped) < len(line_deduped)
        and line_deduped[201] == generate_text(201, 50)
    )

    rows = sorted(corpus_pipeline.run(spark, folder).collect())
    assert brute_force.count_sequences(rows, 2048) > 1 and {
        row.doc_id for row in rows
    } == set(span_deduped)
    for doc_id, (_, remaining) in span_deduped.items():
        ids = np.frombuffer(
            b"".join(row.ids for row in rows if row.doc_id == doc_id), "<u4"
        )
        text = remaining.decode(errors="ignore")
        assert list(ids) == [*brute_force.token_ids(WORD_TOKENIZER, text), 0]


@pytest.mark.parametrize("name", dict(corpus_pipeline.STAGES))
def test_each_stage_handles_empty_input(spark, folder, name):
    stage = dict(corpus_pipeline.STAGES)[name]
    assert stage(spark, store(table(spark, {})), folder).collect() == []


def test_preserves_schema_of_dirty_input_until_packing(spark, folder):
    docs = input_df = make_dirty_docs(spark)
    for _, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_df.dtypes
        docs = store(stage(spark, docs, folder))
    assert sorted(row.doc_id for row in docs.collect()) == [-(2**63), 1, 2]
