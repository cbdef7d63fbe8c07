"""Entity matching: lists of every size give the same rows, and odd terms
behave as literal substrings."""

from tessera.operators import events as ev

# limits that send a term list of any size through the automaton, or through the join on beginnings
AUTOMATON = {"few": 0}
BEGINNINGS = {"few": 0, "broadcast_characters": 0}


def test_all_ways_of_matching_are_equal(spark, sf001, odd_dir):
    for folder in (sf001, odd_dir):
        events = spark.read.parquet(f"{folder}/history_events.parquet")
        terms = spark.read.parquet(f"{folder}/entity_terms.parquet")
        small = sorted(tuple(r) for r in ev.entity_list_counts(events, terms).collect())
        assert small
        for limits in (AUTOMATON, BEGINNINGS):
            assert sorted(tuple(r) for r in ev.entity_list_counts(events, terms, **limits).collect()) == small


def test_literal_substrings(spark):
    # made-up events: '%' and '.' are literal, case matters, repeats count once per event
    events = spark.createDataFrame([
        ("1945", "the 50% Accord and the 50% Accord", None, "Law", "Valmora", "year"),
        ("1946", "St. Amberlie met St. Amberlie", None, "Faith", "Valmora ", "year"),
        ("1947", "St Amberlie and 50 Accord", None, "Faith", "Valmora", "year"),
        ("1948", "valmoraese Valmoraese", None, "Trade", "Port", "year"),
        ("1949", None, None, "Trade", "Port", "year"),
    ], "date string, description string, lang string, category1 string, category2 string, "
       "granularity string")
    terms = spark.createDataFrame([("50% Accord",), ("St. Amberlie",), ("Valmora",), ("",),
                                   ("  ",), ("Valmora",)], "term string")
    got = sorted(tuple(r) for r in ev.entity_list_counts(events, terms).collect())
    for limits in (AUTOMATON, BEGINNINGS):
        assert got == sorted(tuple(r) for r in ev.entity_list_counts(events, terms, **limits).collect())
    assert got == [("50% Accord", "Law", "Valmora", 1), ("St. Amberlie", "Faith", "Valmora ", 1),
                   ("Valmora", "Trade", "Port", 1)]


def test_long_list_of_short_terms(spark):
    # made-up events; the terms are all strings of one and two letters, and a few longer ones
    events = spark.createDataFrame([("abca", "x", "y"), ("", "x", "y"), ("b", "x", "z")],
                                   "description string, category1 string, category2 string")
    letters = "abcdefghijklmnopqrstuvwxyz"
    terms = [*letters, *(a + b for a in letters for b in letters), "abca", "bcad"]
    terms = spark.createDataFrame([(t,) for t in terms], "term string")
    want = {(t, "x", "y", 1) for t in ("a", "b", "c", "ab", "bc", "ca", "abca")} | {("b", "x", "z", 1)}
    for limits in ({}, BEGINNINGS):
        rows = [tuple(r) for r in ev.entity_list_counts(events, terms, **limits).collect()]
        assert set(rows) == want and len(rows) == len(want)


def test_no_terms(spark):
    events = spark.createDataFrame([("abca", "x", "y")], "description string, category1 string, category2 string")
    terms = spark.createDataFrame([(" ",), (None,)], "term string")
    for limits in ({}, AUTOMATON, BEGINNINGS):
        assert ev.entity_list_counts(events, terms, **limits).isEmpty()
