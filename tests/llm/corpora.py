"""Synthetic test texts, including deliberately malformed inputs and edge cases."""

import random

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n",
    " \t\r\n\x0b\x0c",
    "a",
    "Two  spaces,   three.\tA tab\r\nand no-break wide \u0085 spaces　 ",
    "It's we'LL they'd 'quoted' 12345 3.14, e.g., U.S.A... ~ a~ ~b ~~ ~",
    "<|endoftext|> before  <|endoftext|>after <|startoftext|>. <|endoftext",
    "ÉCOLE İSTANBUL ΟΔΟΣ straße é J̌ ́x ﬁ",
    "日本語の文章には空白がありません。" * 30,
    "👩‍👩‍👧 🙂🙂 \x00\x01\x1c \x7f �",
    "a" * 3000,
    "ab " * 1000,
    " " * 700 + "x",
]


def generate_text(seed, n_words, vocab_size=2000):
    """Generate a text of synthetic words with a heavily skewed frequency distribution."""
    rng = random.Random(seed)
    return " ".join(word(int(vocab_size ** rng.random())) for _ in range(n_words))


def word(number):
    syllables = ["ka", "lo", "mi", "ré", "tu", "san", "öl", "vi", "ne", "dor"]
    return "".join(syllables[int(digit)] for digit in str(number))


def table(spark, texts):
    """Create a documents DataFrame from ``{doc_id: text}``."""
    return spark.createDataFrame(list(texts.items()), "doc_id bigint, text string")


# Column names that collide with the operators' internal columns.
CONFLICTING_COLUMNS = (
    "line",
    "size",
    "kept",
    "spans",
    "start",
    "n",
    "fingerprint",
    "severity",
    "ids",
    "a.b",
)
EXPECTED_CLEAN_TEXTS = {
    -(2**63): generate_text(1, 40),
    1: generate_text(1, 40),
    2: "zz " + generate_text(2, 40),
    2**63 - 1: None,
}


def make_dirty_docs(spark):
    """Create documents with conflicting column names and null and duplicate ids.

    Dropping null ids and deduplicating the rows yields ``EXPECTED_CLEAN_TEXTS``.
    """
    rows = [
        *EXPECTED_CLEAN_TEXTS.items(),
        (1, EXPECTED_CLEAN_TEXTS[1]),
        (2, "aa"),
        (2, None),
        (None, "no id"),
    ]
    extra_schema = ", ".join(f"`{name}` string" for name in CONFLICTING_COLUMNS)
    full_rows = [(*row, None, *CONFLICTING_COLUMNS) for row in rows]
    return spark.createDataFrame(
        full_rows, f"doc_id bigint, text string, n_chars bigint, {extra_schema}"
    )
