"""Source divergence against exact integer arithmetic; all texts are made up for the test."""

import re
from collections import Counter, defaultdict

import pytest

from tessera.llm import divergence

SCHEMA = "text string, lang string, source string, term string, share long"


def _difference(p, q):
    return (p - q) ** 2 // (p + q)


def expected(rows, least):
    counts, documents = defaultdict(Counter), defaultdict(Counter)
    for text, lang, source, *_ in rows:
        terms = [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in re.findall(r"[A-Za-z\x80-\U0010FFFF]+", text or "")]
        counts[lang or "", source or ""].update(terms)
        documents[lang or ""].update(set(terms))
    found = set()
    for lang, source in counts:
        vocabulary = [t for t, n in documents[lang].items() if n >= least]
        sources = {s: c for (x, s), c in counts.items() if x == lang}

        def shares(count):
            words = sum(count[t] for t in vocabulary)
            return [1 + 10 ** 9 * (count[t] + 2) // (words + 2 * len(vocabulary)) for t in vocabulary]

        own, common = shares(sources[source]), shares(sum(sources.values(), Counter()))
        pairs = [(-sum(map(_difference, own, shares(c))), s.encode()) for s, c in sources.items() if s != source]
        terms = [(-_difference(p, q), t.encode()) for t, p, q in zip(vocabulary, own, common)
                 if sources[source][t] and p > q]
        for part, items in (("pair", sorted(pairs)), ("term", sorted(terms)[:10])):
            found |= {(lang, source, part, item.decode(), -value, i + 1) for i, (value, item) in enumerate(items)}
    return found


@pytest.mark.parametrize("cells", [1 << 20, 8])
def test_shares_pairs_and_terms(spark, monkeypatch, cells):
    monkeypatch.setattr(divergence, "CELLS", cells)
    words = "The the Äpfel äpfel Ärger don't x1y 漢字 𝒳 end\x00stop a-b HOUSE house".split(" ")
    rows = [(" ".join(words[(i * j) % len(words)] for j in range(i % 17)), ("en", "de", None)[i % 3],
             (None, "", "b", "c", "é")[i % 5], "clash", i) for i in range(90)]
    rows += [(None, "en", "no text", None, None), ("rare words only", "fr", "one", None, None), ("", "fr", "two", None, None),
             ("house " * 5000, "en", "b", None, None)] + [("same", "en", "copies", None, None)] * 9
    found = [tuple(r) for r in divergence.source_divergence(spark.createDataFrame(rows, SCHEMA), 4).collect()]
    assert len(found) == len(set(found)) and set(found) == expected(rows, 4)


def test_no_documents(spark):
    assert divergence.source_divergence(spark.createDataFrame([], SCHEMA)).count() == 0
