"""Search by binary codes against a full scan."""

import numpy as np
import pytest

from tessera.llm import code_search
from tessera.llm.code_search import approximate_top_k

SCHEMA = "vec_id long, vector array<double>, code string, shard long"


def test_substring_radii_miss_no_code():
    rng = np.random.default_rng(1)
    for radius in (0, 3, 40, 103, 255):
        for _ in range(200):
            spread = rng.multinomial(radius, rng.dirichlet(np.ones(code_search.SUBSTRINGS)))
            assert any(d <= r for d, r in zip(spread, code_search.substring_radii(radius)))


def test_finds_nine_in_ten_neighbours(spark, monkeypatch):
    monkeypatch.setattr(code_search, "SHARD_ROWS", 700)
    rng = np.random.default_rng(6)
    vectors = rng.normal(size=(12, 24))[rng.integers(12, size=3000)] + rng.normal(size=(3000, 24))
    vectors[100:160] = vectors[100]
    nan, inf = float("nan"), float("inf")
    odd = [None, [], [0.0] * 24, [nan] * 24, [inf] * 24, [None] * 24]
    rows = [(i, v.tolist(), "clash", 1) for i, v in enumerate(vectors)]
    rows += [(20 * i + 6000, v, None, None) for i, v in enumerate(odd)] + [(None, vectors[0].tolist(), None, None), rows[40]]
    found = {}
    for r in sorted(approximate_top_k(spark.createDataFrame(rows, SCHEMA), "vec_id % 20 = 0").collect()):
        found.setdefault(r.query_id, []).append((r.rank, r.vec_id, r.score))
    assert found.keys() == set(range(0, 3000, 20))
    hits = 0
    for query, answers in found.items():
        scores = vectors @ vectors[query]
        best = [i for i in np.lexsort((np.arange(3000), -scores.round(9))) if i != query][:20]
        hits += len({i for _, i, _ in answers} & set(best))
        assert [rank for rank, _, _ in answers] == list(range(1, len(answers) + 1))
        assert [s for _, _, s in answers] == pytest.approx(scores[[i for _, i, _ in answers]].tolist())
        assert answers == sorted(answers, key=lambda a: (-a[2], a[1]))
    assert hits >= 0.9 * 20 * len(found)
    assert [i for _, i, _ in found[100]][:20] == list(range(101, 121))


def test_tables_without_neighbours(spark):
    assert approximate_top_k(spark.createDataFrame([], SCHEMA), "true").count() == 0
    assert approximate_top_k(spark.createDataFrame([(1, [1.0], "", 1)], SCHEMA), "true").count() == 0
    mixed = spark.createDataFrame([(1, [1.0], "", 1), (2, [1.0, 2.0], "", 1)], SCHEMA)
    with pytest.raises(Exception, match="all vectors need the length"):
        approximate_top_k(mixed, "true").count()
