import zlib

import numpy as np
import pytest

from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    EXPECTED_CLEAN_TEXTS,
    table,
    make_dirty_docs,
)
from wordloom.llm import queries
from wordloom.llm.packing import assemble_sequences, split_into_pieces, pack_pieces
from wordloom.llm.queries import WORD_TOKENIZER
from wordloom.llm.tokenizer import get_tokenizer_path


def expected_pieces(texts, capacity):
    for doc_id in sorted(texts):
        ids = np.array(
            [*brute_force.token_ids(WORD_TOKENIZER, texts[doc_id]), 0], "<u4"
        )
        for piece, start in enumerate(range(0, len(ids), capacity)):
            piece_ids = ids[start : start + capacity]
            yield doc_id, piece, start, len(piece_ids), piece_ids.tobytes()


def make_pieces_df(spark, lengths):
    rows = [(n, 0, length, "kept", "old") for n, length in enumerate(lengths)]
    schema = "doc_id long, piece int, length long, size string, offset string"
    return spark.createDataFrame(rows, schema)


def test_query_packs_within_one_bin_of_sequential_best_fit(
    spark, sample_tables, sample_texts
):
    rows = queries.sequence_layout(spark, sample_tables).collect()
    expected = [
        (*row, zlib.crc32(ids)) for *row, ids in expected_pieces(sample_texts, 2048)
    ]
    assert sorted(row[:5] for row in rows) == expected
    baseline_bins = brute_force.count_best_fit_decreasing_bins(
        [row.length for row in rows], 2048
    )
    assert brute_force.count_sequences(rows, 2048) <= baseline_bins + 1


def test_assigns_pieces_to_best_fit_bin_and_breaks_ties_by_rank(spark):
    rows = sorted(
        pack_pieces(make_pieces_df(spark, [60, 70, 80, 25, 25, 20]), 100).collect()
    )
    assert [row.sequence_id for row in rows] == [2, 1, 0, 1, 2, 0]
    assert [(row.size, row.offset) for row in rows[3:]] == [
        ("kept", n) for n in (70, 60, 80)
    ]


def test_packs_many_equal_and_tiny_pieces_without_wasted_space(spark):
    lengths = [1] * 3000 + [60] * 40 + [30] * 100 + [100] * 5
    rows = pack_pieces(make_pieces_df(spark, lengths), 100).collect()
    assert len(rows) == len(lengths)
    assert brute_force.count_sequences(rows, 100) == sum(lengths) / 100


def test_edge_case_texts_round_trip_through_sequences(spark):
    texts = dict(enumerate([*EDGE_CASE_TEXTS, "a " * 7, "a " * 8]))
    packed_df = pack_pieces(
        split_into_pieces(
            table(spark, texts), get_tokenizer_path(WORD_TOKENIZER), 8, 0
        ),
        8,
    )
    sequences = {
        row.sequence_id: row.ids for row in assemble_sequences(packed_df).collect()
    }
    assert sorted(
        (*row[:4], sequences[row.sequence_id][4 * row.offset :][: 4 * row.length])
        for row in packed_df.collect()
    ) == list(expected_pieces(texts, 8))


def test_deduplicates_dirty_input_when_splitting(spark):
    pieces_df = split_into_pieces(
        make_dirty_docs(spark), get_tokenizer_path(WORD_TOKENIZER), 16, 0
    )
    assert sorted(map(tuple, pieces_df.collect())) == list(
        expected_pieces(EXPECTED_CLEAN_TEXTS, 16)
    )


@pytest.mark.parametrize("length", [None, 0, 101])
def test_rejects_invalid_piece_length(spark, length):
    with pytest.raises(ValueError):
        pack_pieces(make_pieces_df(spark, [5, length]), 100)
