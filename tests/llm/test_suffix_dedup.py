import hashlib
import random

import pytest

from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    CONFLICTING_COLUMNS,
    EXPECTED_CLEAN_TEXTS,
    generate_text,
    table,
    make_dirty_docs,
)
from wordloom.llm import queries, suffix_dedup
from wordloom.llm.documents import select_texts
from wordloom.llm.suffix_dedup import find_repeats, remove_repeats


def collect_repeats(docs, *args):
    rows = find_repeats(docs, *args).collect()
    return {row.doc_id: (list(map(tuple, row.spans)), bytes(row.kept)) for row in rows}


def test_query_matches_brute_force(spark, sample_tables, sample_texts):
    expected = brute_force.find_repeated_spans(sample_texts, 50)
    rows = queries.repeated_passages(spark, sample_tables).collect()
    assert len(rows) == len(expected) and any(row.n_removed for row in rows)
    for row in rows:
        spans, retained_bytes = expected[row.doc_id]
        assert (
            row.n_bytes
            == len(sample_texts[row.doc_id].encode())
            == row.n_removed + len(retained_bytes)
        )
        assert (row.n_spans, row.kept_sha256) == (
            len(spans),
            hashlib.sha256(retained_bytes).hexdigest(),
        )


@pytest.mark.parametrize("window, waves", [(1, 1), (12, 3), (50, 2)])
def test_edge_case_and_long_texts_match_brute_force(spark, monkeypatch, window, waves):
    monkeypatch.setattr(suffix_dedup, "SEGMENT_BYTES", 997)
    monkeypatch.setattr(suffix_dedup, "SORTED_BYTES", 500)
    rng = random.Random(window)
    passage = generate_text(0, 3000)
    texts = EDGE_CASE_TEXTS * 2 + ["".join(rng.choices("ab", k=300)) for _ in range(10)]
    texts += [
        passage,
        passage[500:549],
        passage[600:650],
        f"x{passage[3000:9000]}y" * 2,
    ]
    texts = dict(zip(rng.sample(range(-99, 99), len(texts)), texts))
    assert collect_repeats(
        table(spark, texts), window, waves
    ) == brute_force.find_repeated_spans(texts, window)


def test_substring_in_every_document_is_handled_as_hot_key(spark):
    texts = {
        n: f"{generate_text(n, 5)}{'=' * 400}{generate_text(n % 7, 12)}"
        for n in range(60)
    }
    docs = table(spark, texts)
    assert suffix_dedup._plan_partitioning(select_texts(docs), 50, 2).hot
    assert collect_repeats(docs) == brute_force.find_repeated_spans(texts, 50)


def test_removal_does_not_split_multibyte_characters(spark):
    docs = table(spark, {1: "Āabcdé", 2: "<ŀabcdè>", 3: "abcd abcd"})
    assert dict(remove_repeats(docs, window=6).collect()) == {
        1: "Āabcdé",
        2: "<>",
        3: "abcd abcd",
    }


def test_preserves_columns_of_dirty_input(spark):
    docs = make_dirty_docs(spark)
    result = remove_repeats(docs)
    expected = EXPECTED_CLEAN_TEXTS | {1: ""}
    assert result.columns == docs.columns
    assert sorted(map(tuple, result.collect())) == [
        (n, text, None if text is None else len(text), *CONFLICTING_COLUMNS)
        for n, text in expected.items()
    ]
