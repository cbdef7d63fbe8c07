"""Clustering: exact matching on small blocks, fairness laws, coreset
weights and k-means laws."""

import itertools

import numpy as np
from pyspark.sql import functions as F

from tessera.operators import clustering as cl
from tessera.plans import contacts


def _total(cost, pairs):
    return sum(cost[i][j] for i, j in pairs)


def test_matching_on_made_up_points(spark):
    # made-up points on a line: red at 0 and 3, blue at 2 and 5
    pts = spark.createDataFrame([(1, 1, [0.0]), (2, 1, [3.0]), (3, 0, [2.0]), (4, 0, [5.0])],
                                "id long, colour int, features array<double>")
    pairs = cl.match_pairs(pts).collect()
    assert sum(r.cost for r in pairs) == 4


def _laws(rows, k):
    by_id = {r.contact_id: r for r in rows}
    for r in rows:
        p = by_id[r.partner_id]
        assert p.partner_id == r.contact_id
        assert p.colour != r.colour
        assert p.cluster == r.cluster
    clusters = {}
    for r in rows:
        clusters.setdefault(r.cluster, [0, 0])[r.colour] += 1
    assert all(a == b for a, b in clusters.values())
    assert len({(r.centre_age, r.centre_balance, r.centre_duration) for r in rows}) <= k


def test_fair_kmeans_laws(spark, sf001):
    rows = contacts.fair_kmeans_contacts(spark, sf001).collect()
    assert rows
    _laws(rows, 5)


def test_fair_coreset_kmeans_laws(spark, sf001):
    rows = contacts.fair_coreset_kmeans(spark, sf001).collect()
    assert rows
    _laws(rows, 5)


def test_coreset_keeps_weight(spark, sf001):
    pts = contacts.contact_points(spark, sf001)
    core = cl.build_coreset(pts, 20, by="colour")
    got = {r.colour: (r.w, r.n) for r in core.rows.groupBy("colour").agg(
        F.sum("weight").alias("w"), F.count(F.lit(1)).alias("n")).collect()}
    want = {r.colour: r["count"] for r in pts.groupBy("colour").count().collect()}
    for c, n in want.items():
        assert got[c][0] == n and got[c][1] <= 20
    members = cl.coreset_membership(pts, core).select("rep_id").distinct()
    assert members.join(core.rows, "rep_id", "left_anti").count() == 0
    assert cl.expand_weights(core.rows).count() == pts.count()


def test_kmeans_laws(spark, sf001):
    rows = contacts.contact_kmeans(spark, sf001).collect()
    centres = {}
    for r in rows:
        centres[r.cluster] = (r.centre_age, r.centre_balance, r.centre_duration)
    assert len(centres) <= 5
    pts = {r.id: r.features for r in contacts.contact_points(spark, sf001, coloured=False).collect()}
    for r in rows:
        d = [sum((a - b) ** 2 for a, b in zip(pts[r.contact_id], centres[c])) for c in sorted(centres)]
        assert min(d) == d[sorted(centres).index(r.cluster)]


def test_seeding_distinct(spark, sf001):
    rows = contacts.kmeanspp_seeding(spark, sf001).collect()
    assert len({r.contact_id for r in rows}) == len(rows) == 5


def test_partition_independence(spark, sf001):
    one = contacts.nearest_centre(spark, sf001)
    a = sorted(tuple(r) for r in one.coalesce(1).collect())
    b = sorted(tuple(r) for r in one.repartition(7).collect())
    assert a == b


def test_equal_colours_keeps_first_ids(spark, sf001):
    pts = contacts.contact_points(spark, sf001)
    eq = contacts.equal_colours(pts)
    by_colour = {c: sorted(r.id for r in pts.where(F.col("colour") == c).collect()) for c in (0, 1)}
    m = min(len(v) for v in by_colour.values())
    got = {c: sorted(r.id for r in eq.where(F.col("colour") == c).collect()) for c in (0, 1)}
    assert got == {c: v[:m] for c, v in by_colour.items()}


def test_blocked_matching_cost_close_to_exact(spark, sf001):
    pts = contacts._fair_points(spark, sf001)
    n = pts.count() // 2
    exact = cl.match_pairs(pts, block=n).agg(F.sum("cost")).first()[0]
    blocked = cl.match_pairs(pts, block=32)
    rows = blocked.collect()
    assert sum(1 for r in rows if r.red_id is not None and r.blue_id is not None) == n
    assert sum(r.cost for r in rows if r.cost is not None) <= 1.5 * exact
