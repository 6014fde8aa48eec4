"""Tokenizing and delimited fields against a direct model of the JVM split rule."""

from __future__ import annotations

import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tessera.functions.text import delimited_fields, tokens, utf8_text


def java_split(s: str, sep: str) -> list[str]:
    """String.split(regex) with limit 0: trailing empty strings removed; '' gives ['']."""
    if s == "":
        return [""]
    parts = re.split(sep, s)
    while parts and parts[-1] == "":
        parts.pop()
    return parts


WS = "[ \t\n\x0b\f\r]"


@pytest.mark.parametrize("line,expected", [
    ("a  b", ["a", "", "b"]),
    (" a", ["", "a"]),
    ("a ", ["a"]),
    ("", [""]),
    ("  ", []),
    ("a b　c", ["a b　c"]),
    ("x\ty\x0bz\fw\rv", ["x", "y", "z", "w", "v"]),
    ("\t\tq", ["", "", "q"]),
])
def test_tokens_edge_cases(spark, line, expected):
    got = spark.createDataFrame([(line,)], "line string").select(tokens("line").alias("t")).first().t
    assert got == expected


@settings(max_examples=30, deadline=None)
@given(st.lists(st.text(alphabet=st.sampled_from(list("ab \t\n\x0b\f\r é")), max_size=12),
                min_size=1, max_size=20))
def test_tokens_match_jvm_split(spark, lines):
    rows = spark.createDataFrame([(i, s) for i, s in enumerate(lines)], "i int, line string") \
        .select("i", tokens("line").alias("t")).collect()
    for r in rows:
        assert r.t == java_split(lines[r.i], WS)


@pytest.mark.parametrize("line,expected", [
    ("Alder,10.50,20.25", ["Alder", "10.50", "20.25"]),
    ("Birch,1,2,extra", ["Birch", "1", "2", "extra"]),
    ("Cedar,,2", ["Cedar", "", "2"]),
    ('"Elm, East",1,2', ['"Elm', ' East"', "1", "2"]),
    ("Fir,1,", ["Fir", "1"]),
    (",1,2", ["", "1", "2"]),
    ("", [""]),
    (",,,", []),
])
def test_delimited_fields(spark, line, expected):
    got = spark.createDataFrame([(line,)], "line string").select(delimited_fields("line").alias("f")).first().f
    assert got == expected == java_split(line, ",")


def test_utf8_replacement_matches_python(spark):
    samples = [b"plain", b"\xc3(26.9", b"\xff\xfeab\xc3", "缺考".encode(), b"", b"\xe7\xbc", None]
    df = spark.createDataFrame([(i, b) for i, b in enumerate(samples)], "i int, b binary")
    got = {r.i: r.t for r in df.select("i", utf8_text("b").alias("t")).collect()}
    for i, b in enumerate(samples):
        assert got[i] == (None if b is None else b.decode("utf-8", "replace"))


def test_tokens_stay_in_jvm(spark):
    plan = spark.createDataFrame([("a b",)], "line string").select(F.explode(tokens("line")))._jdf \
        .queryExecution().executedPlan().toString()
    assert "Python" not in plan
