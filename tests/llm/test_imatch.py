import math
from collections import Counter

import numpy as np
import pytest

from tests.comparing import get_executed_plan
from tests.llm.corpora import EDGE_CASE_TEXTS, generate_text, table, make_dirty_docs
from wordloom.llm.imatch import (
    build_lexicon,
    fingerprint_documents,
    fingerprint_similarity,
)

CORPUS = {n: generate_text(n, 300, 20_000) for n in range(200)}
IDF_RANGE = {"min_idf": math.log(9), "max_idf": math.log(120)}


def get_terms_in_idf_range():
    doc_freqs = Counter(word for text in CORPUS.values() for word in set(text.split()))
    return sorted(
        word for word, count in doc_freqs.items() if 9 <= len(CORPUS) / count <= 120
    )


@pytest.fixture(scope="module")
def lexicon(spark):
    return build_lexicon(table(spark, CORPUS), **IDF_RANGE)


def compute_similarities(spark, lexicon, pairs):
    texts = dict(enumerate(text for pair in pairs for text in pair))
    rows = fingerprint_documents(table(spark, texts), lexicon).collect()
    fingerprints = [row.fingerprint for row in sorted(rows)]
    pairs_df = spark.createDataFrame(
        list(zip(fingerprints[::2], fingerprints[1::2])), "a string, b string"
    )
    return np.array(
        [row[0] for row in pairs_df.select(fingerprint_similarity("a", "b")).collect()]
    )


def test_lexicon_indexes_terms_in_idf_range_in_sorted_order(lexicon):
    assert dict(lexicon.table.collect()) == {
        word: n for n, word in enumerate(get_terms_in_idf_range())
    }


def test_fingerprint_depends_only_on_set_of_lexicon_terms(spark, lexicon):
    terms = sorted(set(CORPUS[0].split()) & set(get_terms_in_idf_range()), reverse=True)
    equivalent = f"{', '.join(terms * 2).upper()} lo unheard"
    pairs = [
        (CORPUS[0], other)
        for other in (equivalent, " ".join(terms[1:]), "lo " * 50_000 + equivalent)
    ]
    same_terms, one_removed, long_text = compute_similarities(spark, lexicon, pairs)
    assert same_terms == long_text == 1 and 0.5 < one_removed < 1


def test_similarity_decreases_with_edited_fraction(spark, lexicon):
    def replace_suffix(n, prefix_len):
        return " ".join(
            CORPUS[n].split()[:prefix_len] + CORPUS[n + 1].split()[prefix_len:]
        )

    pairs = [
        (CORPUS[n], replace_suffix(n, prefix_len))
        for prefix_len in (290, 200, 0)
        for n in range(100)
    ]
    light_edit, heavy_edit, unrelated = compute_similarities(
        spark, lexicon, pairs
    ).reshape(3, -1)
    assert (
        np.mean(light_edit > heavy_edit) > 0.95
        and np.mean(heavy_edit > unrelated) > 0.95
    )
    assert unrelated.mean() < 0.02


def test_texts_without_terms_match_only_their_duplicates(spark, lexicon):
    assert all(
        compute_similarities(
            spark, lexicon, [(None, ""), *zip(EDGE_CASE_TEXTS, EDGE_CASE_TEXTS)]
        )
        == 1
    )
    assert all(
        compute_similarities(
            spark, lexicon, list(zip(EDGE_CASE_TEXTS[1:], EDGE_CASE_TEXTS[2:]))
        )
        == 0
    )


def make_near_duplicates(text, count):
    """Return synthetic copies of ``text``, each with one word replaced from another text."""
    copies = [text.split() for _ in range(count)]
    for n, copy in enumerate(copies):
        copy[n % len(copy)] = CORPUS[n % len(CORPUS)].split()[n // len(CORPUS)]
    return [" ".join(copy) for copy in copies]


def test_lexicon_keeps_terms_of_cluster_with_one_third_of_rows(spark):
    text = generate_text(999, 300, 20_000)
    docs = table(
        spark, dict(enumerate([*CORPUS.values(), *make_near_duplicates(text, 100)]))
    )
    cluster_terms = set(text.split()).difference(*map(str.split, CORPUS.values()))
    assert cluster_terms and cluster_terms <= {
        row.term for row in build_lexicon(docs).table.collect()
    }


@pytest.mark.parametrize(
    "n_copies", [100, 300, 1800], ids=["a third", "most", "nearly all"]
)
def test_near_duplicates_are_similar_regardless_of_cluster_size(spark, n_copies):
    text = generate_text(999, 300, 20_000)
    copies = make_near_duplicates(text, n_copies)
    lexicon = build_lexicon(table(spark, dict(enumerate([*CORPUS.values(), *copies]))))
    others = [CORPUS[n] for n in range(100)]
    edited = [" ".join(text.split()[:200] + other.split()[:100]) for other in others]
    pairs = [(text, other) for other in (*copies[:100], *edited, *others)]
    light_edit, heavy_edit, unrelated = compute_similarities(
        spark, lexicon, pairs
    ).reshape(3, -1)
    assert light_edit.min() > 0.3 and np.mean(heavy_edit > unrelated) > 0.9
    assert unrelated.mean() < 0.02


def test_text_without_lexicon_terms_falls_back_to_its_own_terms(spark, lexicon):
    terms = [f"unheard{n}" for n in range(100)]
    variants = (
        ", ".join(terms[::-1] * 2).upper(),
        " ".join([*terms[1:], get_terms_in_idf_range()[0]]),
    )
    same_terms, one_changed = compute_similarities(
        spark, lexicon, [(" ".join(terms), x) for x in variants]
    )
    assert same_terms == 1 and 0.3 < one_changed < 1


def test_lexicon_over_broadcast_limit_gives_same_fingerprints(
    spark, cramped_spark, lexicon
):
    docs = table(cramped_spark, CORPUS)
    rows = fingerprint_documents(docs, build_lexicon(docs, **IDF_RANGE)).collect()
    assert sorted(rows) == sorted(
        fingerprint_documents(table(spark, CORPUS), lexicon).collect()
    )


def test_handles_dirty_and_empty_input(spark, lexicon):
    docs = make_dirty_docs(spark)
    empty_df = table(spark, {})
    fingerprints_df = fingerprint_documents(docs, lexicon, keep=["size"])
    assert fingerprints_df.columns == ["doc_id", "size", "fingerprint"]
    assert fingerprints_df.count() == docs.distinct().count()
    assert fingerprint_documents(empty_df, build_lexicon(empty_df)).collect() == []


def test_small_lexicon_uses_broadcast_join_without_collect_set(spark, lexicon):
    plan = get_executed_plan(fingerprint_documents(table(spark, CORPUS), lexicon))
    assert "collect_set" not in plan and "BroadcastHashJoin" in plan


def test_terms_are_sent_to_python_in_batches(spark, cramped_spark, lexicon):
    texts = {n: " ".join(get_terms_in_idf_range()[:n]) for n in (0, 1, 7, 8, 9, 16, 17)}
    batched_df = fingerprint_documents(table(spark, texts), lexicon)
    assert "explode(sequence(" in get_executed_plan(batched_df)
    non_broadcast_lexicon = build_lexicon(table(cramped_spark, CORPUS), **IDF_RANGE)
    unbatched_df = fingerprint_documents(
        table(cramped_spark, texts), non_broadcast_lexicon
    )
    assert sorted(batched_df.collect()) == sorted(unbatched_df.collect())
