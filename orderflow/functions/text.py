"""Text column functions used across the planning jobs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Plain colour words recognised in part names, matched case-insensitively and
# also inside longer words.
SIMPLE_COLORS = ["black", "white", "red", "green", "blue"]


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c: str | Column) -> Column:
    """Remove surrounding white space of any kind (spaces, tabs, newlines)."""
    return F.regexp_replace(_col(c), r"^\s+|\s+$", "")


def is_blank(c: str | Column) -> Column:
    """True for null, empty or white-space-only text, or the word ``null`` in any case."""
    v = _col(c)
    return v.isNull() | strip_ws(v).rlike(r"^(?i)(null)?$")


def text_before(c: str | Column, sep: str) -> Column:
    """Text before the first ``sep``; the whole text when ``sep`` is absent."""
    return F.substring_index(_col(c), sep, 1)


def split_get(c: str | Column, sep: str, index: int) -> Column:
    """Zero-based piece of ``c`` split on the literal ``sep``; null when absent."""
    pattern = "".join("\\" + ch if not ch.isalnum() else ch for ch in sep)
    return F.get(F.split(_col(c), pattern, -1), index)


def keyword_pattern(words: list[str]) -> str:
    """Case-insensitive alternation of literal words."""
    return "(?i)(" + "|".join(words) + ")"


def mask_keywords(c: str | Column, words: list[str], token: str) -> Column:
    """Replace every case-insensitive match of the words by ``token``."""
    return F.regexp_replace(_col(c), keyword_pattern(words), token)


def first_keyword(c: str | Column, words: list[str]) -> Column:
    """Leftmost match as written in the text; empty text when there is none."""
    return F.regexp_extract(_col(c), keyword_pattern(words), 1)


def keyword_flags(c: str | Column, words: list[str]) -> dict[str, Column]:
    """One ``is_<word>`` flag per word: whether the text contains it, ignoring case."""
    low = F.lower(_col(c))
    return {f"is_{w.lower()}": low.contains(w.lower()) for w in words}
