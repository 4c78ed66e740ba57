"""Check that tokens stay in long contiguous runs, which keeps the boundary shuffle small."""

from tests.comparing import rows_of, measure_shuffle_bytes
from wordloom.operators.cooccurrence import (
    count_pairs,
    encode_pairs,
    tokenize_independent_texts,
    word_ids,
)
from wordloom.operators.windows import sliding_windows


def make_word_id_lookup(spark):
    return word_ids(spark.range(8).selectExpr("id AS word_id", "string(id) AS word"))


def measure_boundary_shuffle_bytes(df):
    return sum(
        size for name, size in measure_shuffle_bytes(df).items() if "block#" in name
    )


def test_large_dictionary_keeps_token_runs_contiguous(spark, cramped_spark):
    def count_cooccurrences(session):
        tokens = session.range(30_000).selectExpr(
            "id AS position", "string(id % 9) AS token"
        )
        return count_pairs(encode_pairs(tokens, make_word_id_lookup(session)))

    cells = count_cooccurrences(cramped_spark)
    assert 0 < measure_boundary_shuffle_bytes(cells) < 30_000
    assert rows_of(cells) == rows_of(count_cooccurrences(spark))


def test_short_texts_avoid_boundary_shuffle(spark):
    texts = spark.range(2000).selectExpr("id", "'0 1 ? 0' AS text")
    tokens, windowing = tokenize_independent_texts(texts, "id")
    cells = count_pairs(encode_pairs(tokens, make_word_id_lookup(spark), windowing))
    assert measure_boundary_shuffle_bytes(cells) < 1000
    assert rows_of(cells) == [(1, 0, 4000)]


def test_non_contiguous_tokens_are_packed_before_shuffle(spark, plans):
    tokens = spark.range(9000).selectExpr(
        "id AS position", "id % 9 AS token", "id % 4 AS genre"
    )
    fragmented_tokens = tokens.where("position % 50 > 0").union(
        tokens.where("position % 50 = 0")
    )
    windows = sliding_windows(fragmented_tokens, keep=["genre"], scattered=9000)
    assert "MapInArrow" in plans[0].partition("Exchange hashpartitioning")[2]
    assert measure_boundary_shuffle_bytes(windows) < 20_000
    assert rows_of(windows) == rows_of(sliding_windows(tokens, keep=["genre"]))
