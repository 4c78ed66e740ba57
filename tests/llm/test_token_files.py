import math
import zlib

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings, strategies

from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    EXPECTED_CLEAN_TEXTS,
    generate_text,
    table,
    make_dirty_docs,
)
from wordloom.errors import StorageError
from wordloom.llm import queries, ragged
from wordloom.llm.elias_fano import EliasFano, encode
from wordloom.llm.queries import WORD_TOKENIZER
from wordloom.llm.token_files import TokenShard, read_token_files, write_token_files
from wordloom.llm.tokenizer import get_tokenizer_path


def expected_rows(texts, end_id):
    start = 0
    for doc_id in sorted(texts):
        ids = np.array(
            [*brute_force.token_ids(WORD_TOKENIZER, texts[doc_id]), end_id], "<u4"
        )
        yield doc_id, start, len(ids), ids.tobytes()
        start += len(ids)


def round_trip(docs, output_dir, end_id, **write_options):
    write_token_files(
        docs,
        str(output_dir),
        get_tokenizer_path(WORD_TOKENIZER),
        end_id,
        **write_options,
    )
    return sorted(
        map(tuple, read_token_files(docs.sparkSession, str(output_dir)).collect())
    )


@given(
    strategies.lists(
        strategies.integers(0, 9) | strategies.integers(0, 2**64 - 1)
    ).map(sorted)
)
@settings(database=None)
def test_elias_fano_round_trips_sorted_values(values):
    encoded = EliasFano(encode(np.array(values, np.uint64)) + b"more")
    assert encoded.take(np.arange(len(encoded))[::-1]).tolist() == values[::-1]


def test_elias_fano_size_is_near_optimal():
    values = np.cumsum(np.random.default_rng(0).lognormal(6, 2, 50_000).astype(int))
    encoded = EliasFano(encode(values))
    assert np.array_equal(encoded.take(np.arange(50_000)), values)
    assert 8 * encoded.n_bytes / 50_000 < 2.25 + math.log2(values[-1] / 50_000)
    with pytest.raises(IndexError):
        encoded.take([50_000])
    with pytest.raises(ValueError):
        encode(values[::-1])


def test_query_matches_reference_tokenizer(spark, sample_tables, sample_texts):
    rows = queries.token_file_round_trip(spark, sample_tables).collect()
    expected = [(*row, zlib.crc32(ids)) for *row, ids in expected_rows(sample_texts, 2)]
    assert sorted(map(tuple, rows)) == expected


def test_shards_are_flat_arrays_with_random_access(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(ragged, "BATCH_BYTES", 500)
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(0, 50_000),
        *(generate_text(n, 50) for n in range(30)),
    ]
    texts, output_dir = {
        500 - n**3: text for n, text in enumerate(texts)
    }, tmp_path / "two words"
    expected = list(expected_rows(texts, 2))
    assert round_trip(table(spark, texts), output_dir, 2, shard_tokens=1000) == expected

    manifest = pq.read_table(output_dir / "manifest").sort_by("start").to_pylist()
    shard_arrays = [
        np.fromfile(output_dir / "shards" / f"{entry['name']}.ids", "<u2")
        for entry in manifest
    ]
    assert len(shard_arrays) > 3
    assert np.concatenate(shard_arrays).astype("<u4").tobytes() == b"".join(
        row[3] for row in expected
    )
    shard = TokenShard(output_dir.as_uri(), manifest[0]["name"])
    assert shard.document(expected[1][0]).tobytes() == expected[1][3]
    with pytest.raises(KeyError):
        shard.document(expected[1][0] + 1)


def test_round_trips_dirty_input_with_32_bit_token_ids(spark, tmp_path):
    expected = list(expected_rows(EXPECTED_CLEAN_TEXTS, 70_000))
    assert round_trip(make_dirty_docs(spark), tmp_path, 70_000) == expected


def test_rejects_reading_missing_corpus_and_overwriting_empty_corpus(spark, tmp_path):
    with pytest.raises(StorageError):
        read_token_files(spark, str(tmp_path))
    assert round_trip(table(spark, {}), tmp_path, 2) == []
    with pytest.raises(StorageError):
        round_trip(table(spark, {}), tmp_path, 2)
