"""Positional shift mask over the cyclic alphabet ``a-z0-9``.

The value is lower-cased; the character at 0-based code-point position ``i`` with index
``k`` in the alphabet (``k = -1`` when absent) becomes ``ALPHABET[(k + key * i) mod 36]``.
Only ``key mod 36`` matters.  This is obfuscation, not encryption: position 0 never moves,
and characters outside the alphabet all collapse to one class, so unmasking is lossy.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The mask's alphabet: lower-case ASCII letters, then the ten digits.
ALPHABET = "abcdefghijklmnopqrstuvwxyz0123456789"
DEFAULT_SHIFT_KEY = 21


def _shift(value: Column, key: int) -> Column:
    step = key % len(ALPHABET)
    alphabet = F.lit(ALPHABET)
    # One element per code point; unlike split, this gives [] for an empty string.
    chars = F.regexp_extract_all(F.lower(value), F.lit("(?s)."), 0)
    shifted = F.transform(
        chars,
        lambda ch, i: F.substring(
            alphabet,
            F.pmod(F.instr(alphabet, ch) - 1 + i.cast("long") * step, F.lit(len(ALPHABET))).cast("int") + 1,
            1,
        ),
    )
    return F.when(value.isNotNull(), F.array_join(shifted, ""))


def shift_mask(value: Column, key: int = DEFAULT_SHIFT_KEY) -> Column:
    """Masked text of ``value``; null stays null and any length works."""
    return _shift(value, key)


def shift_unmask(value: Column, key: int = DEFAULT_SHIFT_KEY) -> Column:
    """Reverse of :func:`shift_mask` up to case and characters outside the alphabet."""
    return _shift(value, -key)
