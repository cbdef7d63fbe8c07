"""Merging departments and checked updates; all rows are made up for the tests."""

import pytest
from pyspark.sql import functions as F

from tessera.operators.integrity import checked_update
from tessera.plans import university

DEPARTMENTS = [("Astrophysics", "Hall", 10), ("Physics", "Hall", 20)]


def _folder(spark, path, departments, courses, students):
    tables = {
        "department": (departments, "dept_name string, building string, budget decimal(12,2)"),
        "course": (courses, "course_id string, title string, dept_name string, credits decimal(2,0)"),
        "student": (students, "ID string, name string, dept_name string, tot_cred string"),
    }
    for name, (rows, schema) in tables.items():
        names = [c.split()[0] for c in schema.split(", ")]
        df = spark.createDataFrame(rows, ", ".join(f"{n} string" for n in names))
        kinds = [c.split()[1] for c in schema.split(", ")]
        df.select(*[F.col(n).cast(k).alias(n) for n, k in zip(names, kinds)]).write.parquet(f"{path}/{name}.parquet")


def _text(rows):
    return [tuple(None if v is None else str(v) for v in r) for r in rows]


def _outcomes(df):
    return sorted((r.table_name, r.outcome, r.rows) for r in df.collect())


def test_refused_rows_keep_the_department(spark, tmp_out):
    courses = [("A-1", "Stars", "Astrophysics", 3), ("A-2", "Dust", "Astrophysics", 0), ("P-1", "Heat", "Physics", 0)]
    students = [("1", "Ann", "Astrophysics", " 12 "), ("1", "Ann", "Astrophysics", " 12 "),
                ("2", None, "Astrophysics", "-4"), ("3", "Bo", "Astrophysics", "n/a"),
                ("4", "Cy", "Astrophysics", "-4"), ("5", None, None, None)]
    _folder(spark, f"{tmp_out}/in", _text(DEPARTMENTS), _text(courses), students)
    got = _outcomes(university.department_merge(spark, f"{tmp_out}/in", out=f"{tmp_out}/new"))
    assert got == [("course", "check", 1), ("course", "moved", 1), ("department", "kept", 1), ("student", "bad_value", 1),
                   ("student", "check", 1), ("student", "moved", 2), ("student", "no_name", 1)]
    new = {(r.ID, r.dept_name) for r in spark.read.parquet(f"{tmp_out}/new/student").collect()}
    assert new == {("1", "Physics"), ("2", "Astrophysics"), ("3", "Astrophysics"), ("4", "Astrophysics"), ("5", None)}
    refused = {(r.ID, r.reason) for r in spark.read.parquet(f"{tmp_out}/new/refused/student").collect()}
    assert refused == {("2", "not_null:student_name"), ("3", "not_number:tot_cred"), ("4", "check:student_tot_cred")}


def test_empty_or_missing_department(spark, tmp_out):
    _folder(spark, f"{tmp_out}/in", _text(DEPARTMENTS), [], [("1", "Ann", "Astrophysics", None)])
    got = university.department_merge(spark, f"{tmp_out}/in", out=f"{tmp_out}/new")
    assert _outcomes(got) == [("department", "deleted", 1), ("student", "moved", 1)]
    assert [r.dept_name for r in spark.read.parquet(f"{tmp_out}/new/department").collect()] == ["Physics"]
    for source, target in (("Alchemy", "Physics"), ("Astrophysics", "Alchemy"), ("Physics", "Physics")):
        path = f"{tmp_out}/{source}-{target}"
        assert university.department_merge(spark, f"{tmp_out}/in", source, target, path).isEmpty()
        assert spark.read.parquet(f"{path}/student").first().dept_name == "Astrophysics"
        assert spark.read.parquet(f"{path}/department").count() == 2


def test_update_to_an_unknown_parent_is_refused(spark):
    course = spark.createDataFrame([("A-1", "Stars", "Physics", 3), ("A-2", "Dust", None, 3)],
                                   "course_id string, title string, dept_name string, credits int")
    parents = {"department": spark.createDataFrame([("Physics",)], "dept_name string")}
    got = checked_update(course, {"dept_name": F.lit("Alchemy")}, F.col("dept_name") == "Physics",
                         university.COURSE, parents)
    assert {(r.course_id, r.dept_name, r._hit, r._refused) for r in got.collect()} == {
        ("A-1", "Physics", True, "foreign_key:course_department"), ("A-2", None, False, None)}
    with pytest.raises(ValueError):
        checked_update(course, {"course_id": F.lit("x")}, F.lit(True), university.COURSE, parents)
