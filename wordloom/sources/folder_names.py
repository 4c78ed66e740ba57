"""Reversible encoding of arbitrary strings as partition directory names.

Spark's built-in escaping does not distinguish the empty string from null, and its handling of
non-ASCII characters depends on the locale of the machine that writes them.
"""

from __future__ import annotations

FOLDER_NAME_PREFIX = "@"


def encode_folder_name(value_sql: str) -> str:
    """Return SQL that encodes a value as a filesystem- and URI-safe name. Nulls are preserved."""
    return f"concat('{FOLDER_NAME_PREFIX}', replace(replace(url_encode({value_sql}), '*', '%2A'), '%', '~'))"


def decode_folder_name(name_sql: str) -> str:
    """Return SQL that decodes a name produced by ``encode_folder_name``."""
    return f"url_decode(replace(substring({name_sql}, 2), '~', '%'))"
