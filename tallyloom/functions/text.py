"""Tokenising expressions.

A token is a maximal run of characters other than the five separators below.  Case,
punctuation and every other character are kept, and tokens compare by exact code points.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Token separators: space, tab, line feed, carriage return and form feed.
TOKEN_SEPARATORS = " \t\n\r\f"
TOKEN_PATTERN = "[^ \\t\\n\\r\\f]+"


def tokens(text: Column | str) -> Column:
    """Array of the tokens of ``text``; empty for a blank text and null for a null one."""
    return F.regexp_extract_all(F.col(text) if isinstance(text, str) else text, F.lit(TOKEN_PATTERN), 0)


def code_point_length(word: Column | str) -> Column:
    """Length in Unicode code points (an emoji made of one code point counts 1)."""
    return F.length(word).cast("int")


def utf16_length(word: Column | str) -> Column:
    """Length in UTF-16 code units, so a character outside the BMP counts 2."""
    return (F.octet_length(F.encode(word, "UTF-16BE")) / 2).cast("int")


def strip_whitespace(value: Column | str) -> Column:
    """Text with surrounding white space removed (tabs and line breaks too, unlike ``trim``)."""
    return F.regexp_replace(F.col(value) if isinstance(value, str) else value, r"^\s+|\s+\z", "")


def is_header_row(columns: list[str] | tuple[str, ...]) -> Column:
    """True for a row in which every column holds exactly its own name (a repeated header)."""
    check = F.lit(True)
    for c in columns:
        check = check & F.coalesce(F.col(c) == F.lit(c), F.lit(False))
    return check


TERM_EDGES = ".,?!;:\"'()"


def terms(text: Column | str) -> Column:
    """The tokens of ``text`` in lower case, without punctuation at their ends; empty ones are left out."""
    return F.array_remove(F.transform(tokens(text), lambda word: F.btrim(F.lower(word), F.lit(TERM_EDGES))), "")
