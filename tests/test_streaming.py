"""Streams equal their batch jobs, also when stopped and restarted midway.

The source folder is made from the real table split into part files, which
arrive in two rounds; the second run resumes from the first run's
checkpoint.
"""

import os
import tempfile
import time
from functools import partial

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from tessera_support import rows_of
from tessera.plans import enrolments, fares, history, university
from tessera.streaming import jobs


def _parts(sf, table, n, order=None):
    t = pq.read_table(os.path.join(sf, f"{table}.parquet"))
    if order:
        t = t.sort_by(order)
    size = (t.num_rows + n - 1) // n
    return [t.slice(i * size, size) for i in range(n)]


def _arrive(folder, parts, start):
    for i, p in enumerate(parts):
        path = os.path.join(folder, f"part-{start + i:03d}.parquet")
        pq.write_table(p, path)
        stamp = time.time() - 1000 + start + i
        os.utime(path, (stamp, stamp))


def _two_rounds(spark, sf, table, run, order=None, n=4):
    src = tempfile.mkdtemp(prefix="stream-src-")
    out = os.path.join(tempfile.mkdtemp(prefix="stream-out-"), "job")
    parts = _parts(sf, table, n, order)
    _arrive(src, parts[:2], 0)
    run(spark, sf, out=out, source=src, files_per_batch=1)
    _arrive(src, parts[2:], 2)
    return run(spark, sf, out=out, source=src, files_per_batch=1)


def test_year_counts_stream(spark, sf001):
    got = _two_rounds(spark, sf001, "history_events", jobs.stream_year_counts)
    assert rows_of(got) == rows_of(history.year_event_report(spark, sf001))


def test_entity_counts_stream(spark, sf001):
    want = rows_of(history.entity_mention_report(spark, sf001))
    assert rows_of(_two_rounds(spark, sf001, "history_events", jobs.stream_entity_counts)) == want
    for characters in (1_000_000, 0):
        long_list = partial(jobs.stream_entity_counts, few=0, broadcast_characters=characters)
        assert rows_of(_two_rounds(spark, sf001, "history_events", long_list)) == want


def test_takes_upsert_stream_out_of_order(spark, sf001):
    # parts arrive in reverse load order: the highest load_id still wins
    src = tempfile.mkdtemp(prefix="stream-src-")
    out = os.path.join(tempfile.mkdtemp(prefix="stream-out-"), "job")
    parts = _parts(sf001, "takes", 4, [("load_id", "descending")])
    _arrive(src, parts[:2], 0)
    jobs.stream_takes_upsert(spark, sf001, out=out, source=src, files_per_batch=1)
    _arrive(src, parts[2:], 2)
    got = jobs.stream_takes_upsert(spark, sf001, out=out, source=src, files_per_batch=1)
    assert rows_of(got) == rows_of(enrolments.takes_upsert(spark, sf001))


def test_cheapest_fares_stream_late_pages(spark, sf001):
    got = _two_rounds(spark, sf001, "fare_pages", jobs.stream_cheapest_fares,
                      order=[("captured_at", "descending")])
    assert rows_of(got) == rows_of(fares.fare_comparison(spark, sf001))


def test_fd_guard_stream_equals_replay(spark, sf001):
    got = _two_rounds(spark, sf001, "section", jobs.stream_fd_guard,
                      order=[("load_id", "ascending")])
    want = university.fd_insert_replay(spark, sf001)
    assert rows_of(got) == rows_of(want)


def test_coreset_stream_keeps_weight(spark, sf001):
    got = _two_rounds(spark, sf001, "bank_contacts", jobs.stream_coreset)
    c = spark.read.parquet(os.path.join(sf001, "bank_contacts.parquet")).where(
        F.col("age").isNotNull() & F.col("marital").isin("married", "single"))
    want = {r.colour: r["count"] for r in c.select(
        F.when(F.col("marital") == "married", 1).otherwise(0).alias("colour"))
        .groupBy("colour").count().collect()}
    got_w = {r.colour: (r.w, r.n) for r in got.groupBy("colour").agg(
        F.sum("weight").alias("w"), F.count(F.lit(1)).alias("n")).collect()}
    for colour, n in want.items():
        assert got_w[colour][0] == n and got_w[colour][1] <= 100
