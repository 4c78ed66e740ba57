import random
from itertools import combinations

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
from wordloom.llm import queries, simhash
from wordloom.llm.simhash import (
    build_block_masks,
    find_near_duplicate_groups,
    remove_near_duplicates,
)


def test_query_matches_brute_force(spark, sample_tables, sample_texts):
    fingerprints = {
        doc_id: brute_force.simhash(text) for doc_id, text in sample_texts.items()
    }
    component_ids = brute_force.hamming_components(fingerprints, 4)
    assert sorted(
        map(tuple, queries.simhash_groups(spark, sample_tables).collect())
    ) == [
        (doc_id, f"{fingerprints[doc_id]:016x}", component_ids[doc_id])
        for doc_id in sorted(fingerprints)
    ]


def test_edge_case_and_long_texts_match_brute_force(spark):
    texts = dict(
        enumerate([*EDGE_CASE_TEXTS, "A b C", "a B\nc", "one two three four five"])
    )
    texts |= {-1: generate_text(0, 60_000), -2: generate_text(0, 59_900)}
    fingerprints = {doc_id: brute_force.simhash(text) for doc_id, text in texts.items()}
    rows = find_near_duplicate_groups(table(spark, texts)).collect()
    assert {row.doc_id: row.fingerprint % 2**64 for row in rows} == fingerprints
    component_ids = brute_force.hamming_components(fingerprints, 4)
    assert {row.doc_id: row.component_id for row in rows} == component_ids


def test_chains_and_dense_clusters_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(simhash, "STRIPE_ROWS", 16)
    rng = random.Random(0)

    def flip_bits(fingerprint, distance):
        return fingerprint ^ sum(1 << bit for bit in rng.sample(range(64), distance))

    values = [rng.getrandbits(64)]
    for step in range(150):
        values.append(flip_bits(values[-1], 5 if step % 50 == 49 else 4))
    values += [flip_bits(2**64 - 1, rng.randrange(8)) for _ in range(400)]
    fingerprints = dict(zip(rng.sample(range(-999, 999), len(values)), values))
    signed_rows = [
        (doc_id, value - (value >> 63 << 64)) for doc_id, value in fingerprints.items()
    ]
    fingerprints_df = spark.createDataFrame(
        signed_rows, "doc_id bigint, fingerprint bigint"
    )
    rows = simhash.cluster_fingerprints(fingerprints_df, 4).collect()
    component_ids = brute_force.hamming_components(fingerprints, 4)
    assert {row.doc_id: row.component_id for row in rows} == component_ids


@pytest.mark.parametrize("n_fingerprints", [0, 10**5, 10**12])
def test_similar_fingerprints_match_under_at_least_one_mask(n_fingerprints):
    masks = build_block_masks(4, n_fingerprints)
    assert len(masks) <= simhash.MAX_TABLES
    for bits in combinations(range(0, 64, 3), 4):
        assert any(mask & sum(1 << bit for bit in bits) == 0 for mask in masks)


def test_preserves_columns_of_dirty_input(spark):
    docs = make_dirty_docs(spark)
    result = remove_near_duplicates(docs)
    assert result.columns == docs.columns
    assert sorted(map(tuple, result.collect())) == [
        (n, text, None, *CONFLICTING_COLUMNS)
        for n, text in EXPECTED_CLEAN_TEXTS.items()
        if n != 1
    ]
