"""Small test tables covering edge cases. All text and corrupt records are synthetic."""

import random
from datetime import datetime, timedelta, timezone
from itertools import combinations, product
from math import inf, nan

import pyarrow as pa
import pyarrow.parquet as pq

from wordloom.schemas import TABLE_SCHEMAS

ARROW_TYPES = {
    "bigint": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp": pa.timestamp("us", "UTC"),
    "array<double>": pa.list_(pa.float64()),
}

WORDS = ["".join(letters) for letters in product("bdgkmptz", "aeiou", ["", "n"])]
STORED_WORDS = [*WORDS[:50], "don't", "two words", "z" * 190]
EDGE_CASE_FILE_NAMES = [
    "b.txt",
    "B.txt",
    "a b+c%20~.txt",
    "_hidden",
    "é/ü*@.txt",
    "",
    "10",
    "9",
    "𝒜",
]
GENRES = ["magazine", "magazine", "Magazine", "a/b=é", "", None]
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "   ",
    "\n",
    "\r\n\r\n",
    " \n ",
    " ba  be  ",
    "ba\tbe bi,",
    "ba\n\nbe\n",
    "ba \r\nbe\rbi\r",
    "BA Ba\u00a0be bi\u200b",
    "don't don't café b2b a ЖУК",
    "\ufeffba be",
    "ba\u2028be\u0085",
    "z" * 190,
]
START_TIME = datetime(2024, 3, 1, tzinfo=timezone.utc)


def write_tables(output_dir, tables):
    """Write a mapping of table name to row tuples as Parquet. Omitted tables are written empty."""
    for name, columns in TABLE_SCHEMAS.items():
        schema = pa.schema(
            {column: ARROW_TYPES[dtype] for column, dtype in columns.items()}
        )
        rows = [dict(zip(columns, row, strict=True)) for row in tables.get(name, [])]
        pq.write_table(
            pa.Table.from_pylist(rows, schema), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


def odd_tables():
    """Return edge-case rows for every input table, keyed by table name."""
    rng = random.Random(7)
    ids = rng.sample(range(70), len(STORED_WORDS) - 2) + [2**40, 2**40 + 3]
    lines = make_edge_case_lines(rng)
    vectors, biases = _generate_model_records(rng, ids)
    return {
        "corpus_lines": lines,
        "documents": [
            (7 * n - 40, text) for n, text in enumerate(_generate_texts(rng, 60, 60))
        ][::-1],
        "word_keys": list(zip(ids, STORED_WORDS)),
        "cooc_cells": _cells(rng, ids),
        "word_vectors": vectors,
        "word_biases": biases,
        "analogy_questions": _generate_questions(rng),
        "word_pairs": _generate_requests(rng),
    }


def make_edge_case_lines(rng):
    """Return shuffled corpus lines with duplicates, including 100 extra copies of one line."""
    texts = _generate_texts(rng, 220, 18)
    ids = rng.sample(range(-500, 40_000), len(texts))
    lines = [
        (
            line_id,
            rng.choice(EDGE_CASE_FILE_NAMES),
            rng.choice(GENRES),
            _random_timestamp(rng),
            text,
        )
        for line_id, text in zip(ids, texts)
    ]
    lines += [
        (-900, "b.txt", None, START_TIME, "\ufeffba opens a file"),
        (2**50, "only null.txt", None, START_TIME + timedelta(days=30), None),
        (2**50 + 1, "only spaces.txt", None, None, "  "),
    ]
    lines += rng.sample(lines, 30) + [lines[-5]] * 100
    rng.shuffle(lines)
    return lines


def make_tiny_tables():
    """Return a minimal dataset: 18 tokens, four words and two runs with coplanar vectors."""
    runs = {"run2": [(1, 0), (0, -1), (4, 3)], "run3": [(1, 0), (0, 2), (3, 4), (0, 0)]}
    ids = [0, 1, 2, 5]
    rated_pairs = [
        ("aa", "bb", 1),
        ("aa", "cc", 5),
        ("bb", "cc", 9),
        ("aa", "dd", 3),
        ("aa", "aa", None),
    ]
    return {
        "corpus_lines": [
            (1, "a.txt", None, timestamp_at_hour(23), "aa bb aa bb aa bb"),
            (2, "b.txt", None, timestamp_at_hour(25), "zz zz zz AA bb"),
            (4, "c.txt", None, timestamp_at_hour(50), None),
            (1, "a.txt", None, timestamp_at_hour(23), "aa bb aa bb aa bb"),
            (3, "b.txt", None, timestamp_at_hour(22), "zz zz aa bb  x cc,"),
        ],
        "word_keys": list(zip(ids, ["aa", "bb", "cc", "dd"])),
        "cooc_cells": [(1, 0, 100), (2, 0, 100), (2, 1, 1), (5, 0, 0)],
        "word_vectors": [
            (i, run, make_planar_vector(*xy))
            for run in runs
            for i, xy in zip(ids, runs[run])
        ],
        "word_biases": [(i, "run3", float(i == 1)) for i in ids],
        "analogy_questions": [
            (1, "kind", "aa", "cc", "cc", "aa"),
            (2, "kind", "aa", "bb", "cc", "bb"),
            (3, None, "aa", "bb", "cc", "dd"),
        ],
        "word_pairs": [(n, *pair, None) for n, pair in enumerate(rated_pairs)] * 2,
    }


def timestamp_at_hour(hour):
    return START_TIME + timedelta(hours=hour)


def make_planar_vector(x, y):
    return [x, y] + [0.0] * 48


def make_topic_lines():
    """Return lines that are each sampled from one of four topics, with skewed word frequencies.

    "bank" belongs to topic a in magazines and to topic b in other genres. "alone" does not
    co-occur with any other word.
    """
    rng = random.Random(3)
    lines = [(-1, "0.txt", "magazine", None, "alone " * 5 + "? " * 20)]
    weights = [1 / rank**0.5 if rank < 12 else 0.2 / rank for rank in range(1, 41)]
    for line_id in range(4000):
        genre = (
            rng.choice(["fiction", "speech", "science"]) if line_id % 10 else "magazine"
        )
        topic = rng.choice("abcd")
        words = rng.choices([topic + word for word in WORDS[:40]], weights, k=11)
        if topic == ("a" if genre == "magazine" else "b"):
            words.append("bank")
        lines.append((line_id, f"{topic}.txt", genre, None, " ".join(words)))
    return lines


def _generate_texts(rng, count, max_words):
    weights = [1 / rank**0.8 for rank in range(1, len(WORDS) + 1)]
    lengths = [rng.randint(1, max_words) for _ in range(count)] + [300]
    return EDGE_CASE_TEXTS + [
        " ".join(rng.choices(WORDS, weights, k=length)) for length in lengths
    ]


def _random_timestamp(rng):
    return rng.choice([None, *(START_TIME + timedelta(hours=7 * n) for n in range(15))])


def _cells(rng, ids):
    """Generate co-occurrence cells.

    The data has a dense component with a hub, a separate chain, isolated words and invalid rows.
    """
    dense_ids = ids[:36] + ids[-2:]
    chain_ids = ids[36:48]
    pairs = {
        pair
        for pair in combinations(dense_ids, 2)
        if ids[0] in pair or rng.random() < 0.4
    }
    pairs = sorted(pairs) + list(zip(chain_ids, chain_ids[1:]))
    counts = [1] * 30 + [2, 2, 3, 4, 7, 8, 20]
    cells = [(max(pair), min(pair), rng.choice(counts)) for pair in pairs]
    edge_case_counts = [99, 100, 250, 0, -(2**31)]
    cells[:5] = [(i, j, x) for (i, j, _), x in zip(cells, edge_case_counts)]
    return cells + [
        (cells[9][1], cells[9][0], 5),
        (ids[3], ids[3], 2),
        (900, ids[0], 3),
    ]


def _generate_model_records(rng, ids):
    vectors, biases = [], []
    for run_index, run in enumerate(["run1", "run2", "run3"]):
        vectors_by_id = {
            i: [round(rng.gauss(0.03, 0.15), 4) for _ in range(50)] for i in [*ids, 900]
        }
        valid_vector = vectors_by_id[ids[1]]
        edge_cases = [
            None,
            [],
            valid_vector[:49],
            [0.0] * 50,
            valid_vector,
            [3 * c for c in valid_vector],
        ]
        edge_cases += [
            [invalid_value, *valid_vector[1:]]
            for invalid_value in (nan, inf, -inf, None)
        ]
        vectors_by_id |= dict(zip(ids[20 + run_index :], edge_cases))
        del vectors_by_id[ids[33 + run_index]]
        vectors += [(i, run, vector) for i, vector in vectors_by_id.items()]
        invalid_biases = {ids[10 + run_index]: None, ids[13 + run_index]: nan}
        ids_with_bias = [i for i in [*ids, 901] if i != ids[16 + run_index]]
        biases += [
            (i, run, invalid_biases.get(i, round(rng.gauss(0.3, 0.2), 4)))
            for i in ids_with_bias
        ]
    return vectors + [(ids[0], "run0", None)], biases + [(ids[0], "run9", 0.5)]


def _random_query_word(rng):
    edge_case_words = [None, "", "Ba", " ba", "unheard", "two words"]
    return rng.choice(edge_case_words if rng.random() < 0.06 else WORDS[:28])


def _generate_questions(rng):
    categories = ["plural", "Plural", "", None]
    questions = [
        (rng.choice(categories), *(_random_query_word(rng) for _ in "abce"))
        for _ in range(50)
    ]
    questions += [questions[0], ("same", *["ba"] * 4), ("unknown", *[None] * 4)]
    return [(3 * n, *question) for n, question in enumerate(questions)]


def _generate_requests(rng):
    ratings = [None, nan, inf, 0.0, 2.5, 2.5, 5.0, 7.5, 10.0]
    requests = [
        (
            5 * n,
            _random_query_word(rng),
            _random_query_word(rng),
            rng.choice(ratings),
            _random_timestamp(rng),
        )
        for n in range(120)
    ]
    requests += rng.sample(requests, 20)
    rng.shuffle(requests)
    return requests
