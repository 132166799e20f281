"""Property tests: Spark expressions agree with plain statements of the same rules."""

from __future__ import annotations

import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tallyloom.functions.mask import ALPHABET, shift_mask, shift_unmask
from tallyloom.operators import text

SETTINGS = settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
TEXTS = st.text(alphabet=st.sampled_from(list("ab Z.,é😀\t\n\r\f\x0b0912-")), max_size=40)


def expected_tokens(s):
    return re.findall(r"[^ \t\n\r\f]+", s)


def expected_mask(s, key):
    out = []
    for i, ch in enumerate(s.lower()):
        k = ALPHABET.find(ch)
        out.append(ALPHABET[(k + key * i) % 36])
    return "".join(out)


@SETTINGS
@given(st.lists(TEXTS, max_size=4))
def test_tokens_match_rule(spark, lines):
    df = spark.createDataFrame([(s,) for s in lines], "line string")
    got = sorted(r.word for r in text.tokenize(df, "line").collect())
    assert got == sorted(w for s in lines for w in expected_tokens(s))


@SETTINGS
@given(st.lists(TEXTS, min_size=1, max_size=4), st.integers(min_value=-100, max_value=100))
def test_mask_matches_rule_and_unmask_restores_alphabet(spark, values, key):
    df = spark.createDataFrame([(s,) for s in values], "v string")
    rows = df.select("v", shift_mask(F.col("v"), key).alias("m"),
                     shift_unmask(shift_mask(F.col("v"), key), key).alias("u")).collect()
    for r in rows:
        assert r.m == expected_mask(r.v, key)
        assert r.u == "".join(ch if ch in ALPHABET else "9" for ch in r.v.lower())
