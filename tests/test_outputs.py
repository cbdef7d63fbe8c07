"""Jobs that write: outputs land in new folders with the promised shape."""

import os

import pytest
from pyspark.sql import functions as F

from tessera.plans import contacts, enrolments, fares, history, songs, university


def _read(spark, path):
    return spark.read.parquet(path)


def test_year_report_written_in_order(spark, sf001, tmp_out):
    out = os.path.join(tmp_out, "years")
    history.year_event_report(spark, sf001, out=out)
    lines = [r.value for r in spark.read.text(out).collect()]
    years = [int(x.strip("[]").split(",")[0]) for x in lines]
    assert years == sorted(years) and lines


def test_rank_report_written_by_count(spark, sf001, tmp_out):
    out = os.path.join(tmp_out, "ranks")
    history.year_rank_report(spark, sf001, out=out)
    counts = [int(r.value.strip("[]").split(",")[1]) for r in spark.read.text(out).collect()]
    assert counts == sorted(counts, reverse=True)


def test_deletes_write_new_versions(spark, sf001, tmp_out):
    d = os.path.join(tmp_out, "dept")
    university.department_delete(spark, sf001, out=d).collect()
    assert _read(spark, f"{d}/course").where(F.col("dept_name") == "Data Science").count() == 0
    c = os.path.join(tmp_out, "course")
    res = {r.table_name: r for r in university.course_delete_cascade(spark, sf001, out=c).collect()}
    assert _read(spark, f"{c}/takes").count() == res["takes"].remaining
    assert _read(spark, f"{c}/section").where(F.col("course_id") == "GEN-100").count() == 0


def test_checked_insert_refuses_or_appends(spark, sf001, tmp_out):
    out = os.path.join(tmp_out, "checked")
    counts = university.fd_checked_insert(spark, sf001, out=out).collect()
    refused = any(r.conflicting_rows > 0 for r in counts)
    assert os.path.exists(os.path.join(out, "refusal")) == refused
    assert os.path.exists(os.path.join(out, "section")) != refused


def test_replay_writes_both_sides(spark, sf001, tmp_out):
    out = os.path.join(tmp_out, "replay")
    res = university.fd_insert_replay(spark, sf001, out=out)
    acc = res.where("accepted").count()
    assert _read(spark, f"{out}/section").count() == acc
    rej = _read(spark, f"{out}/rejected")
    assert rej.where(F.col("broken_rule").isNull()).count() == 0


def test_enrolment_changes_write(spark, sf001, tmp_out):
    for job in (enrolments.takes_upsert, enrolments.grade_update, enrolments.takes_delete_orphans,
                enrolments.takes_insert_ignore, enrolments.write_rules):
        out = os.path.join(tmp_out, job.__name__)
        job(spark, sf001, out=out).count()
        assert _read(spark, out).count() > 0


def test_partition_routing_and_move(spark, sf001, tmp_out):
    out = os.path.join(tmp_out, "routing")
    rows = {r.partition: r.rows for r in enrolments.year_partition_routing(spark, sf001, out=out)
            .collect()}
    routed = _read(spark, f"{out}/takes")
    for p, n in rows.items():
        if p is not None:
            assert routed.where(F.col("partition") == p).count() == n
    assert _read(spark, f"{out}/unrouted").count() == rows[None]
    mv = os.path.join(tmp_out, "move")
    enrolments.year_partition_move(spark, sf001, out=mv).count()
    sec = _read(spark, f"{mv}/section")
    assert sec.where((F.col("new_partition") == "p2000") & (F.col("year") == 2009)).count() == 0


def test_fare_comparison_sets_aside_unpriced(spark, sf001, tmp_out):
    out = os.path.join(tmp_out, "fares")
    n = fares.fare_comparison(spark, sf001, out=out).count()
    assert _read(spark, f"{out}/comparison").count() == n
    assert _read(spark, f"{out}/unpriced").where(F.col("price_text").rlike("^[0-9,]+$")).count() == 0


def test_song_predictions_csv(spark, sf001, tmp_out):
    out = os.path.join(tmp_out, "songs")
    n = songs.song_year_regression(spark, sf001, out=out).count()
    csv = spark.read.option("header", True).csv(f"{out}/predictions")
    assert csv.columns == ["Id", "Predictions"] and csv.count() == n
    rep = spark.read.json(f"{out}/report").first()
    assert rep.val_rmse < rep.mean_rmse


def test_fair_kmeans_writes_report(spark, sf001, tmp_out):
    out = os.path.join(tmp_out, "fair")
    contacts.fair_kmeans_contacts(spark, sf001, out=out).count()
    rep = spark.read.json(f"{out}/report").first()
    assert rep.balance == 1.0
    assert _read(spark, f"{out}/centres").count() <= 5
