"""Row positions, per-group slices and count ranks against brute force."""

from pyspark.sql import functions as F

from tessera.operators import relational
from tessera.operators.relational import first_by, rank_by_count, slice_per_group, with_position


def test_positions_many_buckets(spark, sf001):
    takes = spark.read.parquet(f"{sf001}/takes.parquet")
    for parts in (1, 7):
        got = with_position(takes.repartition(parts), ["load_id"], n_buckets=50)
        rows = sorted((r.load_id, r.position) for r in got.select("load_id", "position").collect())
        assert [p for _, p in rows] == list(range(len(rows)))


def test_positions_per_group(spark, sf001):
    c = spark.read.parquet(f"{sf001}/bank_contacts.parquet").where(F.col("marital").isNotNull())
    got = with_position(c, ["contact_id"], by=["marital"], start=1, n_buckets=13)
    pdf = c.select("contact_id", "marital").toPandas()
    pdf["want"] = pdf.groupby("marital")["contact_id"].rank(method="first").astype(int)
    want = dict(zip(pdf.contact_id, pdf.want))
    assert all(want[r.contact_id] == r.position for r in got.collect())


def test_slice_per_group(spark):
    # made-up rows: two groups of 5 and 2
    df = spark.createDataFrame([(g, i) for g, n in (("a", 5), ("b", 2)) for i in range(n)],
                               "g string, i long")
    got = sorted((r.g, r.i) for r in slice_per_group(df, ["g"], ["i"], 1, 3).collect())
    assert got == [("a", 1), ("a", 2), ("a", 3), ("b", 1)]


def test_rank_by_count(spark):
    df = spark.createDataFrame([("w", 5), ("x", 3), ("y", 3), ("z", 1)], "k string, count long")
    got = {r.k: r["rank"] for r in rank_by_count(df).collect()}
    assert got == {"w": 1, "x": 2, "y": 2, "z": 4}


def test_first_by_keeps_null_keys(spark):
    df = spark.createDataFrame([(1, "a", 10), (2, "a", 20), (3, None, 30), (4, None, 40)],
                               "o long, k string, v long")
    got = sorted(tuple(r) for r in first_by(df, ["k"], "o", last=True).collect())
    assert got == [(2, "a", 20), (3, None, 30), (4, None, 40)]


def test_value_at_position(spark, sf001):
    from tessera.operators.relational import value_at_position
    takes = spark.read.parquet(f"{sf001}/takes.parquet")
    ids = sorted(r.load_id for r in takes.select("load_id").collect())
    for k in (0, 1, len(ids) // 2, len(ids) - 1):
        assert value_at_position(takes, "load_id", k, n_buckets=23) == ids[k]
    assert value_at_position(takes, "load_id", len(ids)) is None


def test_small_tables_are_numbered_in_one_bucket(spark, monkeypatch):
    cuts, bucket_of = [], relational._bucket_of
    monkeypatch.setattr(relational, "_bucket_of", lambda df, keys, own: cuts.append(len(own)) or bucket_of(df, keys, own))
    found = with_position(spark.range(500).selectExpr("999 - id AS id"), ["id"]).collect()
    assert cuts == [0] and all(r.position == r.id - 500 for r in found)
