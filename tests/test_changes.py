"""Deletes, validated inserts and cross-entropy on small made-up rows."""

import math
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from tessera.operators import changes as ch
from tessera.operators import integrity as ig
from tessera.operators import learning as ln


def test_delete_refused_by_no_action_key(spark):
    # made-up courses and prerequisites: CS-101 is required by CS-190
    course = spark.createDataFrame([("CS-101",), ("CS-190",), ("BIO-1",)], "course_id string")
    prereq = spark.createDataFrame([("CS-190", "CS-101"), ("BIO-1", None)],
                                   "course_id string, prereq_id string")
    gone = course.where(F.col("course_id") == "CS-101")
    remaining, _ = ig.delete_cascade(prereq, ["course_id"], gone, ["course_id"])
    with pytest.raises(ig.DanglingReference):
        ig.refuse_dangling(remaining, ["prereq_id"], gone, ["course_id"], "prereq_course")
    fine = course.where(F.col("course_id") == "BIO-1")
    remaining, removed = ig.delete_cascade(prereq, ["course_id"], fine, ["course_id"])
    ig.refuse_dangling(remaining, ["prereq_id"], fine, ["course_id"], "prereq_course")
    assert removed.count() == 1


def test_insert_rows_validates(spark):
    # made-up departments and courses, with a NULL reference and a repeat
    dept = spark.createDataFrame([("Physics", "North Hall", D("52500"))],
                                 "dept_name string, building string, budget decimal(12,2)")
    target = spark.createDataFrame([("PHY-101", "Mechanics", "Physics", D(4))],
                                   "course_id string, title string, dept_name string, "
                                   "credits decimal(2,0)")
    rows = spark.createDataFrame([
        ("PHY-101", "Again", "Physics", D(3)),     # stored key
        ("PHY-102", "Waves", "Physics", D(3)),        # fine
        ("PHY-102", "Waves II", "Physics", D(3)),  # repeated in batch
        ("ALC-1", "Gold", "Alchemy", D(3)),           # unknown department
        ("GEN-1", "General", None, D(0)),              # credits must be > 0
        ("GEN-2", "General", None, D(2)),              # NULL reference passes
    ], "course_id string, title string, dept_name string, credits decimal(2,0)")
    from tessera.plans.university import COURSE
    new, rejected = ig.insert_rows(target, rows, COURSE, {"department": dept})
    assert sorted(r.course_id for r in new.collect()) == ["GEN-2", "PHY-101", "PHY-102"]
    reasons = {(r.course_id, r.reason) for r in rejected.collect()}
    assert ("ALC-1", "foreign_key:course_department") in reasons
    assert ("GEN-1", "check:course_credits") in reasons
    assert len(reasons) == 4


def test_cross_entropy(spark):
    df = spark.createDataFrame([([1.0, 0.0], [0.5, 0.5]), ([0.0, 1.0], [0.0, 1.0])],
                               "y array<double>, p array<double>")
    got = df.select(ln.cross_entropy(df, "y", "p").alias("ce")).first().ce
    assert abs(got - math.log(2) / 2) < 1e-12


def test_update_from_first_source_row(spark):
    from tessera.operators import changes as ch
    # made-up grades and two corrections for the same enrolment
    target = spark.createDataFrame([("s1", "B"), ("s2", "C"), ("s3", None)], "id string, grade string")
    source = spark.createDataFrame([("s1", "A", 2), ("s1", "A-", 1), ("s3", "F", 5)],
                                   "id string, new string, seq int")
    got = sorted(tuple(r) for r in ch.update_from(target, source, ["id"], {"grade": "new"},
                                                  "seq").collect())
    assert got == [("s1", "A-", True), ("s2", "C", False), ("s3", "F", True)]


def test_strict_upsert_refuses_repeats(spark):
    from tessera.operators import changes as ch
    rows = spark.createDataFrame([(1, "k", "a"), (2, "k", "b")], "o long, k string, v string")
    with pytest.raises(ValueError):
        ch.upsert(rows.limit(0), rows, ["k"], "o", strict=True)
    assert ch.upsert(rows.limit(0), rows, ["k"], "o").collect()[0].v == "b"


def test_upsert_newer_applies_only_later_versions(spark, monkeypatch):
    """Made-up grades; small blocks make the merge across blocks do the work."""
    monkeypatch.setattr(ch, "ORDER_BLOCK", 2)
    rows = spark.createDataFrame(
        [(1, "a", 5, "A"), (2, "a", 9, None), (3, "a", 7, "B"), (4, "b", 3, None), (5, "b", 3, "C"),
         (6, "b", 4, "D"), (7, "b", 2, "E"), (8, None, 1, "F"), (9, None, 0, "G")],
        "n long, k string, day int, grade string")
    got = ch.upsert_newer(rows.limit(0), rows, ["k"], "n", "day", ["grade"])
    assert sorted(map(tuple, got.collect())) == [
        (1, "a", 9, "A"), (4, "b", 4, "D"), (8, None, 1, "F"), (9, None, 0, "G")]
