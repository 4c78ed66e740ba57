"""Run a ``tokenizers`` tokenizer in Spark tasks, caching the encoding of each distinct word."""

from __future__ import annotations

import os
from pathlib import Path
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from wordloom.llm.ragged import Ragged, lengths_to_offsets

T = TypeVar("T")

ID_TYPE = "<u4"
MAX_REMEMBERED_WORDS = 600_000
MAX_REMEMBERED_LENGTH = 64

_WORDS_PER_CALL = 512
_SEPARATOR = b" ~"
_TRIAL_TEXT = (
    "It's one of the  words, e.g.\n\tin the U.S., 12 345 déjà vu... Of the end. \n so"
)


def get_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class SharedTokenizer:
    """A tokenizer file broadcast once to the executors. Its size is independent of the data."""

    def __init__(self, spark: SparkSession, path: str):
        self._shared = spark.sparkContext.broadcast(
            {"definition": Path(path).read_text("utf-8")}
        )

    def encoder(self) -> Encoder:
        """Return this worker's encoder, whose word cache is reused across tasks."""
        state = self._shared.value
        if "encoder" not in state:
            state["encoder"] = Encoder(state["definition"])
        return state["encoder"]

    def derived(self, kind: type[T]) -> T:
        """Return ``kind(encoder)``, built once per worker and cached."""
        state = self._shared.value
        if kind.__name__ not in state:
            state[kind.__name__] = kind(self.encoder())
        return state[kind.__name__]


class Encoder:
    """Produces the same ids as ``Tokenizer.encode(text, add_special_tokens=False)``, much faster.

    Common tokenizers never merge across word boundaries, so a text's ids are the concatenated ids
    of its words. If a probe text shows otherwise, the encoder falls back to encoding whole texts.
    """

    def __init__(self, definition: str):
        # Disable multithreading, since Spark allocates one core per task.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.largest_id = max(self.tokenizer.get_vocab().values())
        self._known: dict[bytes, bytes] = {}
        self._separator = self._ids(_SEPARATOR)
        self._by_word = len(self._separator) == 1
        probe = _TRIAL_TEXT.encode()
        if not np.array_equal(
            self.encode(Ragged.from_binary([probe])).values, self._ids(probe)
        ):
            self._by_word, self._known = False, {}

    def word_edges(self, texts: Ragged) -> np.ndarray:
        """Return the byte offsets of text boundaries and of word boundaries that no token crosses.

        A word boundary is a space after a character known not to be whitespace, or a period or
        comma after an ASCII letter.
        """
        data = texts.values
        is_boundary = np.zeros(len(data) + 1, bool)
        if self._by_word:
            # Characters with a UTF-8 lead byte of C3 to DF, or E4 and above, are never whitespace.
            is_non_space = (data > 0x20) & (data < 0x7F)
            is_non_space[1:] |= (data[:-1] >= 0xC3) & (data[:-1] <= 0xDF)
            is_non_space[2:] |= data[:-2] >= 0xE4
            is_letter = ((data | 0x20) >= ord("a")) & ((data | 0x20) <= ord("z"))
            is_punct = (data == ord(".")) | (data == ord(","))
            is_boundary[1:-1] = (is_non_space[:-1] & (data[1:] == ord(" "))) | (
                is_letter[:-1] & is_punct[1:]
            )
        is_boundary[texts.offsets] = True
        return np.flatnonzero(is_boundary)

    def encode(self, texts: Ragged) -> Ragged:
        """Return the token ids of each UTF-8 text."""
        boundaries = self.word_edges(texts)
        words = Ragged(texts.values, boundaries).to_binary().dictionary_encode()
        ids_by_word = pa.array(
            self._look_up(words.dictionary.to_numpy(False)), pa.large_binary()
        )
        ids = Ragged.from_binary(ids_by_word.take(words.indices), ID_TYPE)
        return Ragged(
            ids.values, ids.offsets[np.searchsorted(boundaries, texts.offsets)]
        )

    def _look_up(self, words: np.ndarray) -> list[bytes]:
        cached_ids = list(map(self._known.get, words))
        new_entries = self._encode_words(
            [word for word, ids in zip(words, cached_ids) if ids is None]
        )
        # Frequent words tend to be cached early, so evict the newest entries first.
        for _ in range(
            min(
                len(self._known) + len(new_entries) - MAX_REMEMBERED_WORDS,
                len(self._known),
            )
        ):
            self._known.popitem()
        self._known.update(
            item
            for item in new_entries.items()
            if len(item[0]) <= MAX_REMEMBERED_LENGTH
        )
        return [
            new_entries[word] if ids is None else ids
            for word, ids in zip(words, cached_ids)
        ]

    def _encode_words(self, words: list[bytes]) -> dict[bytes, bytes]:
        """Encode words in separator-delimited batches to amortize the per-call overhead."""
        batchable = [w for w in words if w[:1] == b" " and not w.decode()[-1].isspace()]
        encoded: dict[bytes, bytes] = {}
        for start in range(0, len(batchable) if self._by_word else 0, _WORDS_PER_CALL):
            batch = batchable[start : start + _WORDS_PER_CALL]
            ids = self._ids(_SEPARATOR.join(batch) + _SEPARATOR)
            sep_positions = np.flatnonzero(ids == self._separator[0])
            # More separators than words means that a word contains the separator itself.
            if len(sep_positions) == len(batch):
                word_ids = Ragged(
                    np.delete(ids, sep_positions),
                    lengths_to_offsets(np.diff(sep_positions, prepend=-1) - 1),
                )
                encoded.update(zip(batch, word_ids.to_binary().to_numpy(False)))
        return encoded | {w: self._ids(w).tobytes() for w in words if w not in encoded}

    def _ids(self, text: bytes) -> np.ndarray:
        [encoding] = self.tokenizer.encode_batch_fast(
            [text.decode()], add_special_tokens=False
        )
        return np.array(encoding.ids, ID_TYPE)
