import random
from fractions import Fraction

import pytest

from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    CONFLICTING_COLUMNS,
    EXPECTED_CLEAN_TEXTS,
    generate_text,
    table,
    make_dirty_docs,
    word,
)
from wordloom.llm import line_dedup, queries
from wordloom.llm.line_dedup import remove_similar_lines
from wordloom.plans.scratch import Scratch


def generate_line_variants(seed, n_lines):
    """Yield random edits of a few base lines, so many pairs fall near the similarity threshold."""
    rng = random.Random(seed)
    base_lines = [
        generate_text(n, size, 300).split()
        for n, size in enumerate((1, 4, 5, 9, 20, 60, 900))
    ]
    for _ in range(n_lines):
        edit_rate = rng.random() / 3
        line = [w for w in rng.choice(base_lines) if rng.random() > edit_rate]
        yield " ".join(
            line
            + [word(rng.randrange(400)) for _ in range(int(edit_rate * len(line) / 3))]
        )


def test_query_matches_brute_force_without_python_udfs(
    spark, sample_tables, sample_texts, plans, monkeypatch
):
    monkeypatch.setattr(
        type(spark.range(0)), "rdd", property(lambda _: pytest.fail("an RDD"))
    )
    result = Scratch().store(
        queries.documents_without_repeated_lines(spark, sample_tables)
    )
    expected = brute_force.without_similar_lines(sample_texts, 0.8)
    assert (
        {row.doc_id: row.text for row in result.collect()} == expected != sample_texts
    )
    for node in ("Python", "Arrow", "Pandas", "Cartesian", "NestedLoop"):
        assert node not in "".join(plans)


@pytest.mark.parametrize("threshold, waves", [(0.5, 1), (0.8, 3), (1.0, 1)])
def test_near_threshold_lines_and_edge_cases_match_brute_force(spark, threshold, waves):
    texts = [
        "\n".join(generate_line_variants(n, 12)) for n in range(40)
    ] + EDGE_CASE_TEXTS * 2
    texts += [
        "p q r s",
        "P q\tr s t\n\np q r s t u v\r\n",
        generate_text(5, 50_000),
        generate_text(5, 49_000),
    ]
    texts = dict(enumerate(texts))
    result = remove_similar_lines(table(spark, texts), threshold, waves)
    assert dict(result.collect()) == brute_force.without_similar_lines(texts, threshold)


def test_near_duplicate_cluster_generates_few_candidate_pairs(spark):
    docs = table(spark, {n: f"{generate_text(0, 30)} visitor{n}" for n in range(2000)})
    min_similarity = Fraction(4, 5)
    lines = line_dedup._build_distinct_lines(docs, min_similarity, Scratch())
    pairs = (
        line_dedup._generate_leader_pairs(lines, min_similarity).distinct().collect()
    )
    assert len(pairs) <= 2 * 2000 and len({pair.doc_id for pair in pairs}) > 1990


def test_removes_line_whose_only_match_is_itself_a_duplicate(spark):
    base = [f"w{n}" for n in range(40)]
    texts = {n: " ".join([*base, f"visitor{n}"]) for n in range(300)}
    texts[300] = " ".join([*base[8:], "visitor7"])
    result = dict(remove_similar_lines(table(spark, texts)).collect())
    assert result == brute_force.without_similar_lines(texts, 0.8) and result[300] == ""


def test_preserves_columns_of_dirty_input(spark):
    docs = make_dirty_docs(spark)
    result = remove_similar_lines(docs)
    expected = EXPECTED_CLEAN_TEXTS | {1: ""}
    assert result.columns == docs.columns
    assert sorted(map(tuple, result.collect())) == [
        (n, text, None if text is None else len(text), *CONFLICTING_COLUMNS)
        for n, text in expected.items()
    ]


def test_tokens_are_not_stored_as_strings_and_counts_are_pre_aggregated(spark, plans):
    texts = {0: "a  b c d a", 1: " A b\tc  d e e", 2: "a  b c  x"}
    result = dict(remove_similar_lines(table(spark, texts)).collect())
    assert result == texts | {1: ""}
    assert "array<string>" not in "".join(plans)
    [count_plan] = [plan for plan in plans if "Union" in plan and "Range (" in plan]
    assert "partial_count" in count_plan.partition("Union")[2]


def test_drops_exact_duplicates_before_sorting_tokens_and_building_bitmaps(
    spark, plans
):
    docs = table(
        spark,
        {n: f"{generate_text(0, 30)}\n{generate_text(n % 3, 30)}" for n in range(30)},
    )
    lines = line_dedup._build_distinct_lines(docs, Fraction(4, 5), Scratch())
    assert sorted(lines.select("doc_id", "line_no").collect()) == [
        (0, 0),
        (1, 1),
        (2, 1),
    ]
    after_shuffle, before_shuffle = plans[-1].split("Exchange")
    for function_name in ("sort_array", "bit_xor"):
        assert function_name in after_shuffle and function_name not in before_shuffle


def test_each_token_flips_one_bitmap_bit_regardless_of_line_length(spark):
    sizes = (1, 15, 16, 17, 511, 512, 513, 3000)
    docs = table(spark, {size: " ".join(map(word, range(size))) for size in sizes})
    expected = {size: [0, 0] for size in sizes}
    for line in line_dedup._hash_lines(docs).collect():
        for token_hash in line.hashes:
            expected[line.doc_id][token_hash >= 0] ^= 1 << token_hash % 64
    lines = line_dedup._build_distinct_lines(docs, Fraction(4, 5), Scratch()).collect()
    assert {
        line.size: [line.bitmap_0 % 2**64, line.bitmap_1 % 2**64] for line in lines
    } == expected
