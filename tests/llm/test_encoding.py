import hashlib
import json
from functools import cache
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings, strategies
from tokenizers import Tokenizer

from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    EXPECTED_CLEAN_TEXTS,
    generate_text,
    table,
    make_dirty_docs,
)
from wordloom.llm import chunked_bpe, queries, tokenizer
from wordloom.llm.chunked_bpe import decode_documents, encode_documents
from wordloom.llm.queries import BYTE_TOKENIZER, WORD_TOKENIZER
from wordloom.llm.ragged import Ragged
from wordloom.llm.tokenizer import Encoder, get_tokenizer_path

FRAGMENTS = [*"  \n\t.,'~1sAé日́  \x1c\x85Σ", "'ll", "the", "<|endoftext|>"]
TEXTS = strategies.lists(
    strategies.lists(strategies.sampled_from(FRAGMENTS)).map("".join)
)


@cache
def encoder(name):
    return Encoder(Path(get_tokenizer_path(name)).read_text())


@cache
def spelling():
    return chunked_bpe._Spelling(encoder(BYTE_TOKENIZER))


def encode_utf8(texts):
    return Ragged.from_binary([(text or "").encode() for text in texts])


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.mark.parametrize("name", [BYTE_TOKENIZER, WORD_TOKENIZER])
@given(texts=TEXTS | strategies.lists(strategies.text()))
@settings(deadline=None, max_examples=300, database=None)
def test_per_word_encoding_matches_reference_tokenizer(name, texts):
    ids = encoder(name).encode(encode_utf8(texts)).to_lists().to_pylist()
    assert ids == [brute_force.token_ids(name, text) for text in texts]


@given(texts=TEXTS, data=strategies.data())
@settings(deadline=None, max_examples=300, database=None)
def test_retokenizes_arbitrary_chunk_boundaries(texts, data):
    text = encode_utf8(texts)
    byte_encoder = encoder(BYTE_TOKENIZER)
    char_offsets = [0, *np.flatnonzero(text.values >> 6 != 0b10)]
    split_offsets = data.draw(strategies.lists(strategies.sampled_from(char_offsets)))
    boundaries = np.union1d(text.offsets, [0, *split_offsets])
    chunk_ids = byte_encoder.encode(Ragged(text.values, boundaries)).values
    ids = chunked_bpe._retokenize_boundaries(
        text, boundaries, chunk_ids, byte_encoder, spelling()
    )
    assert ids.to_lists().to_pylist() == [
        brute_force.token_ids(BYTE_TOKENIZER, t) for t in texts
    ]


def test_word_cache_size_is_bounded(monkeypatch):
    monkeypatch.setattr(tokenizer, "MAX_REMEMBERED_WORDS", 100)
    word_encoder = Encoder(Path(get_tokenizer_path(WORD_TOKENIZER)).read_text())
    for text in (generate_text(seed, 80) for seed in range(9)):
        ids = word_encoder.encode(encode_utf8([text])).values
        assert ids.tolist() == brute_force.token_ids(WORD_TOKENIZER, text)
        assert 20 < len(word_encoder._known) <= 100


def test_tokenizer_with_prefix_space_encodes_whole_texts():
    definition = json.loads(Path(get_tokenizer_path(BYTE_TOKENIZER)).read_text())
    definition["pre_tokenizer"]["add_prefix_space"] = True
    text = "One, two. Three"
    definition = json.dumps(definition)
    ids = Encoder(definition).encode(encode_utf8([text])).values
    assert ids.tolist() == Tokenizer.from_str(definition).encode(text).ids


def test_round_trip_query_matches_reference_tokenizer(
    spark, sample_tables, sample_texts
):
    rows = queries.bpe_round_trip(spark, sample_tables).collect()
    assert sorted(row.doc_id for row in rows) == sorted(sample_texts)
    for row in rows:
        ids = brute_force.token_ids(BYTE_TOKENIZER, sample_texts[row.doc_id])
        decoded = brute_force.tokenizer(BYTE_TOKENIZER).decode(
            ids, skip_special_tokens=False
        )
        assert row[1:4] == (len(ids), sha256(",".join(map(str, ids))), sha256(decoded))


@pytest.mark.parametrize("chunk_bytes", [1, 64])
def test_reuses_shared_passages_without_changing_token_ids(spark, chunk_bytes):
    passage = generate_text(0, 30_000)
    texts = dict(
        enumerate(
            [*EDGE_CASE_TEXTS * 2, f"x{passage}", f"{generate_text(1, 9)}{passage}y"]
        )
    )
    path = get_tokenizer_path(BYTE_TOKENIZER)
    encoded_df = encode_documents(table(spark, texts), path, chunk_bytes)
    rows = sorted(encoded_df.collect())
    expected = [brute_force.token_ids(BYTE_TOKENIZER, text) for text in texts.values()]
    assert [row.ids for row in rows] == expected
    assert rows[-1].n_reused > 0.99 * len(passage.encode())
    assert dict(decode_documents(encoded_df, path).collect()) == {
        n: t or "" for n, t in texts.items()
    }


def test_decoding_invalid_ids_matches_reference_tokenizer(spark):
    id_lists = [[], [127], [33768, 64], [50256, 50257, 99_999, 0], list(range(50257))]
    rows = [*enumerate(id_lists), (None, None), (-1, [None, -5, 64])]
    encoded_df = spark.createDataFrame(rows, "doc_id bigint, ids array<int>")
    expected = brute_force.tokenizer(BYTE_TOKENIZER).decode_batch(
        id_lists, skip_special_tokens=False
    )
    decoded = decode_documents(encoded_df, get_tokenizer_path(BYTE_TOKENIZER)).collect()
    assert dict(decoded) == dict(enumerate(expected)) | {None: "", -1: "a"}


def test_handles_dirty_and_empty_input(spark):
    path = get_tokenizer_path(BYTE_TOKENIZER)
    rows = encode_documents(make_dirty_docs(spark), path).collect()
    assert sorted(row[:2] for row in rows) == [
        (n, brute_force.token_ids(BYTE_TOKENIZER, text))
        for n, text in EXPECTED_CLEAN_TEXTS.items()
    ]
    assert encode_documents(table(spark, {}), path).collect() == []
