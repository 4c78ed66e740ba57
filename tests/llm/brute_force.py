"""Brute-force reference implementations of the operators, computed from ``{doc_id: text}``."""

import re
from bisect import bisect_left, insort
from collections import Counter, defaultdict
from fractions import Fraction
from functools import cache
from itertools import groupby

import numpy as np
import xxhash
from tokenizers import Tokenizer

from wordloom.llm.tokenizer import get_tokenizer_path


def find_repeated_spans(texts, window):
    """Return the removed spans and the remaining bytes for each document."""
    seen, results = set(), {}
    for doc_id in sorted(texts):
        data = (texts[doc_id] or "").encode()
        windows = [
            data[start : start + window] for start in range(len(data) - window + 1)
        ]
        removed = np.zeros(len(data), bool)
        for start, substring in enumerate(windows):
            if substring in seen:
                removed[start : start + window] = True
        seen.update(windows)
        boundaries = np.flatnonzero(
            np.diff(removed, prepend=False, append=False)
        ).tolist()
        remaining = np.frombuffer(data, np.uint8)[~removed].tobytes()
        results[doc_id] = (list(zip(boundaries[::2], boundaries[1::2])), remaining)
    return results


def without_similar_lines(texts, threshold):
    """Remove near-duplicate lines by comparing each with every earlier line that shares a token."""
    min_similarity = Fraction(str(threshold))
    sizes = []
    inverted_index = defaultdict(list)
    results = {}
    for doc_id in sorted(texts):
        retained_lines = []
        for line in (texts[doc_id] or "").split("\n"):
            tokens = set(re.findall(r"[^ \t\r]+", line.lower()))
            overlaps = Counter(
                other for token in tokens for other in inverted_index[token]
            )
            if not any(
                n * min_similarity.denominator
                >= min_similarity.numerator * (len(tokens) + sizes[other] - n)
                for other, n in overlaps.items()
            ):
                retained_lines.append(line)
            for token in tokens:
                inverted_index[token].append(len(sizes))
            sizes.append(len(tokens))
        results[doc_id] = None if texts[doc_id] is None else "\n".join(retained_lines)
    return results


def simhash(text, shingle_size=4):
    words = (text or "").encode().lower().split()
    shingles = [
        words[start : start + shingle_size]
        for start in range(max(len(words) - shingle_size + 1, 1))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(b" ".join(s), 42) for s in shingles if s], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * np.sum(hashes >> bit & 1) > len(hashes)
    )


def hamming_components(fingerprints, max_distance):
    """Map each id to the smallest id in its connected component."""
    roots = {}
    for root in sorted(fingerprints):
        stack = [] if root in roots else [root]
        while stack:
            fingerprint = fingerprints[stack.pop()]
            for other in fingerprints.keys() - roots.keys():
                if (fingerprint ^ fingerprints[other]).bit_count() <= max_distance:
                    roots[other] = root
                    stack.append(other)
    return roots


@cache
def tokenizer(name):
    return Tokenizer.from_file(get_tokenizer_path(name))


@cache
def token_ids(name, text):
    return tokenizer(name).encode(text or "", add_special_tokens=False).ids


def count_best_fit_decreasing_bins(lengths, capacity):
    """Return the number of bins (sequences) used by sequential best-fit decreasing."""
    free_space = []
    for length in sorted(lengths, reverse=True):
        best_fit = bisect_left(free_space, length)
        insort(
            free_space,
            (free_space.pop(best_fit) if best_fit < len(free_space) else capacity)
            - length,
        )
    return len(free_space)


def count_sequences(pieces, capacity):
    """Return the number of sequences, asserting that each is contiguous and within capacity."""
    sorted_pieces = sorted(pieces, key=lambda row: (row.sequence_id, row.offset))
    sequences = [
        list(rows) for _, rows in groupby(sorted_pieces, lambda row: row.sequence_id)
    ]
    for rows in sequences:
        ends = np.cumsum([row.length for row in rows]).tolist()
        assert [row.offset for row in rows] == [0, *ends[:-1]] and ends[-1] <= capacity
    return len(sequences)


def find_nearest_neighbors(vectors, query_id, k):
    """Return the top ``k`` (id, inner product) pairs, excluding the query vector itself."""
    query = np.array(vectors[query_id], float)
    scores = {
        other: float(query @ vectors[other]) for other in vectors.keys() - {query_id}
    }
    return sorted(scores.items(), key=lambda pair: (-pair[1], pair[0]))[:k]
