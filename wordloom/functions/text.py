"""Text normalization and tokenization expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from wordloom.settings import VocabularyRule

_FINAL_NEWLINE_PATTERN = r"(?:\r\n|\r|\n)\z"
_CR_OR_MISSING_NEWLINE_PATTERN = r"\r\n?|(?<![\r\n])\z"
_SPACE_ONLY_LINE_PATTERN = r"(?<![^\n]) ++\n"
_TRAILING_SPACES_PATTERN = r"(?<! ) ++(?=\n)"


def normalize_line_endings(text: str) -> Column:
    """Convert line endings to LF and strip the final terminator so it adds no extra line."""
    normalized = rf"regexp_replace(regexp_replace({text}, r'{_FINAL_NEWLINE_PATTERN}', ''), r'\r\n?', '\n')"
    return F.expr(f"if({_has_newline_sql(text)}, {normalized}, {text})")


def normalize_tokens(text: str) -> Column:
    """Return the lowercased tokens as a space-delimited string, or null if there are none.

    Only spaces and line endings are delimiters. Leading and inner empty tokens are kept and
    trailing ones are dropped, so a line of spaces has no tokens, while an empty line has one
    empty token. Most texts need no trimming and take a fast path that skips the regexes.
    """
    is_clean = " AND ".join(
        [f"NOT contains({text}, '{substring}')" for substring in (r"\r", r" \n")]
        + [f"NOT endswith({text}, '{suffix}')" for suffix in (" ", r"\n")]
    )
    terminated = rf"regexp_replace({text}, r'{_CR_OR_MISSING_NEWLINE_PATTERN}', '\n')"
    trimmed = f"regexp_replace({terminated}, r'{_SPACE_ONLY_LINE_PATTERN}|{_TRAILING_SPACES_PATTERN}', '')"
    cleaned = (
        rf"if({is_clean}, {text}, regexp_replace(nullif({trimmed}, ''), r'\n\z', ''))"
    )
    return F.expr(rf"lower(replace({cleaned}, '\n', ' '))")


def token_count(text: str) -> Column:
    """Return the number of tokens in a text, or null if there are none."""
    return F.array_size(F.split(normalize_tokens(text), " "))


def meets_min_length(token: str, rule: VocabularyRule) -> Column:
    """Check whether a token has at least ``rule.min_length`` code points."""
    return F.expr(f"length({token}) >= {rule.min_length}")


def matches_pattern(token: str, rule: VocabularyRule) -> Column:
    """Check whether the rule's pattern matches the whole token."""
    return F.col(token).rlike(rf"\A(?:{rule.pattern})\z")


def is_word(token: str, rule: VocabularyRule) -> Column:
    """Check whether a token passes the rule's length and pattern filters, ignoring frequency."""
    return meets_min_length(token, rule) & matches_pattern(token, rule)


def _has_newline_sql(text: str) -> str:
    return f"contains({text}, chr(10)) OR contains({text}, chr(13))"
