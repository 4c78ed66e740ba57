"""Sum word vectors over a block of texts."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from wordloom.kernels.arrays import (
    as_matrix,
    as_list_array,
    group_indices_by_value,
    row_slices,
)


def sum_texts(texts: pa.Table, words: pa.Table, size: int) -> dict | None:
    """Return ``n_tokens``, ``n_known`` and the ``total`` of in-vocabulary vectors per ``key``."""
    if not len(texts):
        return None
    keys = pc.dictionary_encode(texts["key"].combine_chunks(), null_encoding="encode")
    n_keys = len(keys.dictionary)
    tokens = pc.split_pattern(texts["text"].combine_chunks(), " ")
    key_codes = keys.indices.to_numpy()[pc.list_parent_indices(tokens).to_numpy()]
    vocab_indices = pc.index_in(tokens.flatten(), words["word"].combine_chunks())
    known_key_codes = key_codes[np.asarray(vocab_indices.is_valid())]
    vector_rows = vocab_indices.drop_null().to_numpy()[
        np.argsort(known_key_codes, kind="stable")
    ]
    n_known = np.bincount(known_key_codes, minlength=n_keys)
    starts = np.cumsum(n_known) - n_known
    vectors = as_matrix(words["vector"]) if len(words) else np.empty((0, size))
    totals = np.zeros((n_keys, size))
    # Texts with the same number of known tokens form a dense block, so they are summed together.
    for length, key_indices in group_indices_by_value(n_known):
        for key_slice in row_slices(len(key_indices), max(length, 1) * size):
            for token_slice in row_slices(length, size):
                idx = starts[key_indices[key_slice], None] + np.arange(
                    token_slice.start, token_slice.stop
                )
                totals[key_indices[key_slice]] += vectors[vector_rows[idx]].sum(
                    axis=1, dtype=np.float64
                )
    return {
        "key": keys.dictionary,
        "n_tokens": np.bincount(key_codes, minlength=n_keys),
        "n_known": n_known,
        "total": as_list_array(totals),
    }
