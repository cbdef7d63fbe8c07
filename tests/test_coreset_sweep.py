"""The comparison of fair clustering on all contacts with clustering through summaries."""

import pytest

from tessera.operators.relational import slice_per_group
from tessera.plans import contacts


def test_sweep_costs(spark, sf001):
    rows = contacts.coreset_quality_sweep(spark, sf001, skip=0, runs=[(60, 2), (60, 6), (10_000, 6)]).collect()
    singles = contacts.contact_points(spark, sf001).groupBy("colour").count().agg({"count": "min"}).first()[0]
    assert [(r.n_per_colour, r.k, r.points) for r in rows] == [(60, 2, 120), (60, 6, 120), (10_000, 6, 2 * singles)]
    for r in rows:
        assert r.full_cost > 0 and r.ratio == pytest.approx(r.coreset_cost / r.full_cost)
        assert 0.5 < r.ratio < 2
    assert rows[1].full_cost < rows[0].full_cost < rows[2].full_cost


def test_sweep_without_contacts(spark, sf001):
    [row] = contacts.coreset_quality_sweep(spark, sf001, skip=10**6, runs=[(300, 5)]).collect()
    assert tuple(row) == (300, 5, 0, 0.0, 0.0, None)


def test_sweep_prepares_a_size_once(spark, sf001, monkeypatch):
    sizes = []

    def counted(points, by, order, skip, n):
        sizes.append(n)
        return slice_per_group(points, by, order, skip, n)

    monkeypatch.setattr(contacts, "slice_per_group", counted)
    rows = contacts.coreset_quality_sweep(spark, sf001, skip=0, runs=[(40, 2), (20, 2), (40, 3)]).collect()
    assert [(r.n_per_colour, r.k, r.points) for r in rows] == [(40, 2, 80), (20, 2, 40), (40, 3, 80)]
    assert sorted(sizes) == [20, 40]
