"""Column expressions against plain-Python versions on generated strings
(made up for the test, including accents, punctuation and white space)."""

import regex
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tessera.functions import leading_year
from tessera.operators.offers import clean_price
from tessera.operators.text import sentences, terms, tokens

ALPHABET = "abcXYZ019 _.,!?-/₹éÖ\n\t'\""
texts = st.lists(st.text(alphabet=ALPHABET, max_size=40), min_size=1, max_size=30)


def _run(spark, values, expr):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    return [r.out for r in df.select("i", expr(F.col("v")).alias("out")).orderBy("i").collect()]


def py_year(v):
    if v is None:
        return None
    head = v.split("/", 1)[0]
    if regex.fullmatch(r"-?[0-9]+", head) and -2**31 <= int(head) < 2**31:
        return int(head)
    return None


def py_price(v):
    if v is None:
        return None
    d = v.replace("₹", "").replace(" ", "").replace(",", "")
    if regex.fullmatch(r"[0-9]+", d) and int(d) < 2**63:
        return int(d)
    return None


def py_tokens(v):
    return regex.findall(r"[\p{L}\p{N}_]+|[^\p{L}\p{N}_\s]", v) if v is not None else []


def py_sentences(v):
    if v is None:
        return []
    pieces = regex.findall(r"[^.!?]*[.!?]+|[^.!?]+", v)
    return [p.strip(" \t\n\r\f\v") for p in pieces if p.strip(" \t\n\r\f\v")]


def py_terms(v):
    return [t.lower() for t in regex.findall(r"[\p{L}\p{N}_]{2,}", v)] if v is not None else []


@settings(max_examples=15, deadline=None)
@given(texts)
def test_leading_year(spark, values):
    values = values + ["-300", "1945/05/08", "c. 1200", "", "1944?", "0012/1", "99999999999"]
    assert _run(spark, values, leading_year) == [py_year(v) for v in values]


@settings(max_examples=15, deadline=None)
@given(texts)
def test_clean_price(spark, values):
    values = values + ["5,499", "₹5,499", "₹ 5,499", "1,05,499", "Sold out", ""]
    assert _run(spark, values, clean_price) == [py_price(v) for v in values]


@settings(max_examples=15, deadline=None)
@given(texts)
def test_tokens_sentences_terms(spark, values):
    assert _run(spark, values, tokens) == [py_tokens(v) for v in values]
    assert _run(spark, values, sentences) == [py_sentences(v) for v in values]
    assert _run(spark, values, terms) == [py_terms(v) for v in values]
