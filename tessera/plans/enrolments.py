"""Jobs that change the enrolment (``takes``) and ``section`` tables.

Each job returns a report DataFrame and writes the new version of the table to
``out``, by default a new scratch folder, leaving the input untouched.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions import trim_ws
from tessera.operators import changes as ch
from tessera.operators.integrity import numeric_text_value
from tessera.operators.relational import first_by, split_at_share
from tessera.plans.university import TAKES
from tessera.session import scratch_path, written
from tessera.sources import read_table

KEY = ["ID", "course_id", "sec_id", "semester", "year"]
TAKES_COLS = ["load_id", "ID", "course_id", "sec_id", "semester", "year", "grade", "recorded_at"]

# Year-range partitions: name, lower bound (included), upper bound (excluded).
YEAR_PARTITIONS = [("p2000", 2000, 2010), ("p2010", 2010, 2020), ("p2020", 2020, 2025)]

# Grade points of the canonical letter grades.
GRADE_POINTS = {"A": 4.0, "A-": 3.7, "B+": 3.3, "B": 3.0, "B-": 2.7, "C+": 2.3,
                "C": 2.0, "C-": 1.7, "D": 1.0, "F": 0.0}


def _takes(spark, data_dir):
    return read_table(spark, data_dir, "takes")


def canonical_grade(c: str = "grade"):
    return F.upper(trim_ws(c))


def takes_insert_ignore(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """The enrolment log inserted into an empty table, skipping repeated keys."""
    takes = _takes(spark, data_dir)
    empty = takes.limit(0)
    result = ch.insert_ignore(empty, takes, KEY, "load_id").select(*TAKES_COLS)
    return written(result, out or scratch_path(spark, "takes_insert_ignore"))


def takes_upsert(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """One current row per enrolment key: the values of its last load."""
    takes = _takes(spark, data_dir)
    result = ch.upsert(takes.limit(0), takes, KEY, "load_id").select(*TAKES_COLS)
    return written(result, out or scratch_path(spark, "takes_upsert"))


def takes_conditional_upsert(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """The enrolment log merged so that a grade changes only for one recorded later.

    The merged table is written to ``out``, by default a new scratch folder.
    """
    takes = _takes(spark, data_dir)
    merged = ch.upsert_newer(takes.limit(0), takes, KEY, "load_id", "recorded_at", ["grade"])
    return written(merged.select(*TAKES_COLS), out or scratch_path(spark, "takes_conditional_upsert"))


def _marked(rows: DataFrame, other: DataFrame, key: list[str], flag: str) -> DataFrame:
    """Adds ``flag``: TRUE where ``other`` has the same complete ``key``, else NULL."""
    return rows.join(other.select(*key).distinct().withColumn(flag, F.lit(True)), key, "left")


def takes_checked_insert(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """The last fifth of the enrolment log inserted row by row under the declared constraints.

    A refused row carries the first constraint that it breaks: length, complete
    key, free key, existing section, existing student. Rows with one key share
    all of these but the length of the grade, so the first row of fitting
    length is the one inserted, and no row has to wait for another's outcome.
    The new table and the refused rows are written under ``out``, by default a
    new scratch folder.
    """
    out = out or scratch_path(spark, "takes_checked_insert")
    stored, arriving = split_at_share(_takes(spark, data_dir), "load_id", "0.8")
    too_long, incomplete = F.lit(False), F.lit(False)
    for c, n in TAKES.lengths.items():
        too_long = too_long | F.coalesce(F.length(c) > n, F.lit(False))
    for k in KEY:
        incomplete = incomplete | F.col(k).isNull()
    firsts = arriving.where(~too_long & ~incomplete).groupBy(*KEY).agg(F.min("load_id").alias("_first"))
    rows = _marked(arriving, stored, KEY, "_stored").join(firsts, KEY, "left")
    rows = _marked(rows, read_table(spark, data_dir, "section"), KEY[1:], "_section")
    rows = _marked(rows, read_table(spark, data_dir, "student"), ["ID"], "_student")
    reason = (F.when(too_long, "too_long").when(incomplete, "null_key").when(F.col("_stored"), "duplicate_key")
              .when(F.col("_section").isNull(), "no_section").when(F.col("_student").isNull(), "no_student")
              .when(F.col("load_id") > F.col("_first"), "duplicate_key"))
    checked = written(rows.select(*TAKES_COLS, reason.alias("reason")), f"{out}/checked")
    stored.select(*TAKES_COLS).unionByName(checked.where("reason is null").drop("reason")).write.parquet(f"{out}/takes")
    checked.where("reason is not null").write.parquet(f"{out}/refused")
    return checked.select("load_id", F.col("reason").isNull().alias("inserted"), "reason")


def student_credit_update(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Total credits of every student from the courses passed, and whether the stored total was wrong.

    Each course counts once, by its largest credits. The student table with the
    new totals is written under ``out``, by default a new scratch folder.
    """
    out = out or scratch_path(spark, "student_credit_update")
    current = first_by(_takes(spark, data_dir), KEY, "load_id", last=True)
    passed = current.where(canonical_grade() != "F").select("ID", "course_id").distinct()
    credits = read_table(spark, data_dir, "course").groupBy("course_id").agg(F.max("credits").alias("credits"))
    earned = passed.join(credits, "course_id").groupBy("ID").agg(F.sum("credits").cast("long").alias("_earned"))
    student = read_table(spark, data_dir, "student")
    total = F.coalesce("_earned", F.lit(0))
    right = F.coalesce(numeric_text_value("tot_cred", 38, 0) == total, F.lit(False))
    rows = written(student.join(earned, "ID", "left").select(*student.columns, total.alias("_total"),
                                                             right.alias("_right")), f"{out}/compared")
    (rows.withColumn("tot_cred", F.col("_total").cast("string")).select(*student.columns)
     .write.parquet(f"{out}/student"))
    return rows.groupBy("ID").agg(F.max("_total").alias("tot_cred"), (~F.bool_and("_right")).alias("changed"))


def grade_update(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Grades updated to canonical form (trimmed, upper case); reports which
    rows changed."""
    takes = _takes(spark, data_dir)
    updated = ch.update_rows(takes, {"grade": canonical_grade()}, flag="changed")
    out = out or scratch_path(spark, "grade_update")
    updated.drop("changed").write.parquet(out)
    return updated.select("load_id", "grade", "changed")


def takes_delete_orphans(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Deletes enrolments whose student does not exist; returns them."""
    takes = _takes(spark, data_dir)
    students = read_table(spark, data_dir, "student").select("ID").distinct()
    remaining, deleted = ch.delete_using(takes, students, ["ID"], keep_matching=True)
    out = out or scratch_path(spark, "takes_delete_orphans")
    remaining.write.parquet(out)
    return deleted.select("load_id", "ID")


def grade_columns() -> dict:
    """Derived columns of an enrolment row, from its stored grade: a grade
    that is not in canonical form has no grade points until updated."""
    g = F.col("grade")
    points = F.create_map(*[x for k, v in GRADE_POINTS.items() for x in (F.lit(k), F.lit(v))])
    return {
        "grade_points": F.element_at(points, g),
        "passed": g.isin(*[k for k in GRADE_POINTS if k != "F"]),
        "recorded_year": F.year("recorded_at"),
    }


def generated_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored derived columns recomputed on insert and update.

    The log is inserted with ``grade_points``, ``passed`` and
    ``recorded_year`` computed; then every grade is updated to canonical
    form and the derived columns are recomputed from the new values.
    Returns one row per enrolment with the values after the update and
    whether the update changed a derived value. Both versions come from the
    same row in one projection.
    """
    gen = grade_columns()
    inserted = ch.with_generated(_takes(spark, data_dir), gen)
    kept = inserted.select("*", F.col("grade_points").alias("_gp"), F.col("passed").alias("_passed"))
    updated = ch.with_generated(kept.withColumn("grade", canonical_grade()), gen)
    return updated.select(
        "load_id", "grade", "grade_points", "passed", "recorded_year",
        (~F.col("grade_points").eqNullSafe(F.col("_gp"))
         | ~F.col("passed").eqNullSafe(F.col("_passed"))).alias("derived_changed"))


def takes_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the later 20% of the log changed in the merged enrolment table."""
    takes = _takes(spark, data_dir)
    early, _ = split_at_share(takes, "load_id", "0.8")
    before = first_by(early, KEY, "load_id", last=True)
    after = first_by(takes, KEY, "load_id", last=True)
    feed = ch.change_feed(before, after, KEY, "load_id", ["grade", "load_id"])
    return feed.select(F.col("load_id").alias("new_load_id"), "op", *KEY,
                       "old_grade", F.col("grade").alias("new_grade"), "old_load_id")


def write_rules(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Ordered write steps and a row policy applied to enrolment rows.

    Steps: grades are canonicalised; rows whose student id is blank are
    skipped; a NULL grade is recorded as 'I' (incomplete) for years before
    2024. Policy: the grade is a known letter grade or 'I', and the year is
    set and within 2000-2024. Rows that pass are written, the others are
    reported as skipped or refused.
    """
    steps = [
        lambda d: d.withColumn("grade", canonical_grade()),
        lambda d: d.withColumn("_skip", F.col("_skip") | F.coalesce(
            F.col("ID").rlike(r"^\s*$"), F.lit(True))),
        lambda d: d.withColumn("grade", F.when(
            F.col("grade").isNull() & (F.col("year") < 2024), F.lit("I")).otherwise(F.col("grade"))),
    ]
    policy = (F.col("grade").isin(*GRADE_POINTS, "I")
              & F.col("year").between(2000, 2024))
    ruled = ch.apply_write_rules(_takes(spark, data_dir), steps, policy)
    out = out or scratch_path(spark, "write_rules")
    ruled.where(F.col("outcome") == "written").drop("outcome").write.parquet(out)
    return ruled.select("load_id", "grade", "outcome")


def year_partition_routing(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Enrolments routed to year-range partitions; rows per partition,
    empty partitions and the unrouted (NULL) partition included."""
    routed = ch.route_partitions(_takes(spark, data_dir), "year", YEAR_PARTITIONS)
    out = out or scratch_path(spark, "year_partition_routing")
    ch.write_partitioned(routed, f"{out}/takes", rejects=f"{out}/unrouted")
    counts = routed.groupBy("partition").count()
    names = F.array(*[F.lit(p) for p, _, _ in YEAR_PARTITIONS], F.lit(None).cast("string"))
    labels = spark.range(1).select(F.explode(names).alias("partition"))
    return labels.join(counts, labels["partition"].eqNullSafe(counts["partition"]), "left") \
                 .select(labels["partition"],
                         F.coalesce(counts["count"], F.lit(0)).alias("rows"))


def year_partition_move(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Sections of year 2009 corrected to 2010, moving to the new partition."""
    section = read_table(spark, data_dir, "section")
    old = ch.route_partitions(section, "year", YEAR_PARTITIONS, name="old_partition")
    old = old.withColumn("_moved", F.coalesce(F.col("year") == 2009, F.lit(False)))
    moved = ch.update_rows(old, {"year": F.lit(2010).cast("decimal(4,0)")}, where=F.col("_moved"))
    moved = ch.route_partitions(moved, "year", YEAR_PARTITIONS, name="new_partition")
    out = out or scratch_path(spark, "year_partition_move")
    ch.write_partitioned(moved.drop("old_partition", "_moved"), f"{out}/section",
                         name="new_partition", rejects=f"{out}/unrouted")
    return moved.where("_moved").select("load_id", "old_partition", "new_partition")


_KEY_SQL = "ID, course_id, sec_id, semester, year"
_COMPLETE = "ID IS NOT NULL AND course_id IS NOT NULL AND sec_id IS NOT NULL " \
            "AND semester IS NOT NULL AND year IS NOT NULL"

TAKES_INSERT_IGNORE_SQL = f"""
SELECT load_id, ID, course_id, sec_id, semester, year, grade, recorded_at FROM takes
QUALIFY NOT ({_COMPLETE}) OR row_number() OVER (PARTITION BY {_KEY_SQL} ORDER BY load_id) = 1
"""

TAKES_UPSERT_SQL = f"""
SELECT load_id, ID, course_id, sec_id, semester, year, grade, recorded_at FROM takes
QUALIFY NOT ({_COMPLETE}) OR row_number() OVER (PARTITION BY {_KEY_SQL} ORDER BY load_id DESC) = 1
"""

TAKES_CONDITIONAL_UPSERT_SQL = f"""
WITH r AS (SELECT *, max(recorded_at) OVER (PARTITION BY {_KEY_SQL} ORDER BY load_id
             ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS before FROM takes WHERE {_COMPLETE})
SELECT min(load_id) AS load_id, {_KEY_SQL}, arg_max(grade, load_id) FILTER (WHERE grade IS NOT NULL) AS grade,
       max(recorded_at) AS recorded_at
FROM r WHERE before IS NULL OR recorded_at > before GROUP BY {_KEY_SQL}
UNION ALL SELECT load_id, {_KEY_SQL}, grade, recorded_at FROM takes WHERE NOT ({_COMPLETE})
"""

_SAME_KEY = "o.ID = t.ID AND o.course_id = t.course_id AND o.sec_id = t.sec_id " \
            "AND o.semester = t.semester AND o.year = t.year"

TAKES_CHECKED_INSERT_SQL = f"""
WITH t AS (SELECT *, row_number() OVER (ORDER BY load_id) <= floor(0.8 * count(*) OVER ()) AS stored,
                  coalesce(length(ID) > 5, false) OR coalesce(length(course_id) > 8, false)
                  OR coalesce(length(sec_id) > 8, false) OR coalesce(length(semester) > 6, false)
                  OR coalesce(length(grade) > 2, false) AS too_long FROM takes),
r AS (SELECT load_id, CASE WHEN too_long THEN 'too_long' WHEN NOT ({_COMPLETE}) THEN 'null_key'
        WHEN EXISTS (SELECT 1 FROM t o WHERE o.stored AND {_SAME_KEY}) THEN 'duplicate_key'
        WHEN NOT EXISTS (SELECT 1 FROM section s WHERE s.course_id = t.course_id AND s.sec_id = t.sec_id
                         AND s.semester = t.semester AND s.year = t.year) THEN 'no_section'
        WHEN NOT EXISTS (SELECT 1 FROM student s WHERE s.ID = t.ID) THEN 'no_student'
        WHEN EXISTS (SELECT 1 FROM t o WHERE NOT o.too_long AND o.load_id < t.load_id AND {_SAME_KEY})
        THEN 'duplicate_key' END AS reason FROM t WHERE NOT stored)
SELECT load_id, reason IS NULL AS inserted, reason FROM r
"""

STUDENT_CREDIT_UPDATE_SQL = f"""
WITH p AS (SELECT DISTINCT ID, course_id FROM ({TAKES_UPSERT_SQL})
           WHERE upper(regexp_replace(grade, '^\\s+|\\s+$', '', 'g')) <> 'F'),
c AS (SELECT course_id, max(credits) AS credits FROM course GROUP BY course_id),
e AS (SELECT ID, sum(credits) AS earned FROM p JOIN c USING (course_id) GROUP BY ID),
s AS (SELECT student.ID, coalesce(earned, 0)::BIGINT AS total, regexp_replace(tot_cred, '^\\s+|\\s+$', '', 'g') AS held
      FROM student LEFT JOIN e USING (ID))
SELECT ID, max(total) AS tot_cred, NOT bool_and(coalesce(
  regexp_full_match(held, '-?[0-9]+') AND TRY_CAST(held AS HUGEINT) = total, false)) AS changed
FROM s GROUP BY ID
"""

GRADE_UPDATE_SQL = """
SELECT load_id, upper(regexp_replace(grade, '^\\s+|\\s+$', '', 'g')) AS grade,
       upper(regexp_replace(grade, '^\\s+|\\s+$', '', 'g')) IS DISTINCT FROM grade AS changed
FROM takes
"""

TAKES_DELETE_ORPHANS_SQL = """
SELECT load_id, ID FROM takes t WHERE NOT EXISTS (SELECT 1 FROM student s WHERE s.ID = t.ID)
"""

TAKES_CHANGE_FEED_SQL = f"""
WITH n AS (SELECT floor(0.8 * count(*)) AS cut FROM takes),
early AS (SELECT * FROM takes QUALIFY row_number() OVER (ORDER BY load_id) <= (SELECT cut FROM n)),
before AS (SELECT * FROM early WHERE {_COMPLETE}
           QUALIFY row_number() OVER (PARTITION BY {_KEY_SQL} ORDER BY load_id DESC) = 1),
after AS ({TAKES_UPSERT_SQL})
SELECT a.load_id AS new_load_id, CASE WHEN b.load_id IS NULL THEN 'insert' ELSE 'update' END AS op,
       a.ID, a.course_id, a.sec_id, a.semester, a.year, b.grade AS old_grade, a.grade AS new_grade,
       b.load_id AS old_load_id
FROM after a LEFT JOIN before b ON a.ID = b.ID AND a.course_id = b.course_id AND a.sec_id = b.sec_id
  AND a.semester = b.semester AND a.year = b.year
WHERE (b.load_id IS NULL OR a.load_id > b.load_id) AND a.load_id NOT IN (SELECT load_id FROM early)
"""

YEAR_PARTITION_ROUTING_SQL = """
WITH r AS (SELECT CASE WHEN year >= 2000 AND year < 2010 THEN 'p2000'
                       WHEN year >= 2010 AND year < 2020 THEN 'p2010'
                       WHEN year >= 2020 AND year < 2025 THEN 'p2020' END AS p FROM takes),
names AS (SELECT * FROM (VALUES ('p2000'), ('p2010'), ('p2020'), (NULL)) v(p))
SELECT names.p AS partition, (SELECT count(*) FROM r WHERE r.p IS NOT DISTINCT FROM names.p)::BIGINT AS rows
FROM names
"""

YEAR_PARTITION_MOVE_SQL = """
SELECT load_id, 'p2000' AS old_partition, 'p2010' AS new_partition FROM section WHERE year = 2009
"""
