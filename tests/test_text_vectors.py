"""Tests for text vectors when the model is too large to broadcast."""

from tests.comparing import assert_same_table, measure_shuffle_bytes
from wordloom.operators.model import init_model
from wordloom.operators.similarity import text_vectors


def test_large_model_matches_broadcast_result_without_shuffling_sums(
    spark, cramped_spark
):
    def compute_vectors(session):
        model_df = init_model(session.range(20).selectExpr("'w' || id AS word"))
        text_expr = (
            "if(id % 9 = 0, NULL, concat('W', id % 23, '  w', id % 29, ' ?')) AS text"
        )
        texts_df = session.range(2100).selectExpr(
            "nullif(id % 2000, 1) AS line", text_expr
        )
        return text_vectors(texts_df, "line", model_df)

    assert (
        sum(measure_shuffle_bytes(compute_vectors(cramped_spark)).values()) < 2100 * 100
    )
    assert_same_table(
        compute_vectors(cramped_spark).toArrow(), compute_vectors(spark).toArrow()
    )
