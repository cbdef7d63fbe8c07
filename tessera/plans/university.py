"""Jobs over the university tables: declared rules, validated load, deletes
and functional dependencies.

The declared rules of the five tables are written once as ``TableSpec``
values; every job reads the raw tables with their declared schema and
applies the rules set-wise.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import integrity as ig
from tessera.operators.relational import split_at_share, union_all
from tessera.session import cut_lineage, scratch_path
from tessera.sources import read_table
from tessera.sources.catalog import manage_tables

DEPARTMENT = ig.TableSpec(
    name="department", key=("dept_name",),
    lengths={"dept_name": 20, "building": 15},
    decimals={"budget": (12, 2)},
    checks={"department_budget": "budget > 0"},
)
COURSE = ig.TableSpec(
    name="course", key=("course_id",),
    lengths={"course_id": 8, "title": 50, "dept_name": 20},
    decimals={"credits": (2, 0)},
    checks={"course_credits": "credits > 0"},
    refs=(ig.Reference("course_department", ("dept_name",), "department", ("dept_name",),
                       "set null"),),
)
STUDENT = ig.TableSpec(
    name="student", key=("ID",),
    lengths={"ID": 5, "name": 20, "dept_name": 20},
    numeric_text={"tot_cred": (3, 0)},
    not_null={"student_name": "name"},
    # tot_cred is text; a value that is not an integer is unknown and passes.
    checks={"student_tot_cred": "tot_cred_value >= 0"},
    refs=(ig.Reference("student_department", ("dept_name",), "department", ("dept_name",),
                       "set null"),),
)
SECTION = ig.TableSpec(
    name="section", key=("course_id", "sec_id", "semester", "year"),
    lengths={"course_id": 8, "sec_id": 8, "semester": 6, "building": 15,
             "room_number": 7, "time_slot_id": 4},
    decimals={"year": (4, 0)},
    checks={"section_semester": "semester IN ('Fall', 'Winter', 'Spring', 'Summer')",
            "section_year": "year > 1701 AND year < 2100"},
    refs=(ig.Reference("section_course", ("course_id",), "course", ("course_id",), "cascade"),),
    order="load_id",
)
TAKES = ig.TableSpec(
    name="takes", key=("ID", "course_id", "sec_id", "semester", "year"),
    lengths={"ID": 5, "course_id": 8, "sec_id": 8, "semester": 6, "grade": 2},
    decimals={"year": (4, 0)},
    refs=(ig.Reference("takes_section", ("course_id", "sec_id", "semester", "year"), "section",
                       ("course_id", "sec_id", "semester", "year"), "cascade"),
          ig.Reference("takes_student", ("ID",), "student", ("ID",), "cascade")),
    order="load_id",
)

# Parents before children.
SPECS = [DEPARTMENT, COURSE, STUDENT, SECTION, TAKES]
SPEC = {s.name: s for s in SPECS}

# Declared column types of the validated tables.
DECLARED_TYPES = {
    "department": [("dept_name", "varchar(20)"), ("building", "varchar(15)"),
                   ("budget", "decimal(12,2)")],
    "course": [("course_id", "varchar(8)"), ("title", "varchar(50)"),
               ("dept_name", "varchar(20)"), ("credits", "decimal(2,0)")],
    "student": [("ID", "varchar(5)"), ("name", "varchar(20)"), ("dept_name", "varchar(20)"),
                ("tot_cred", "decimal(3,0)")],
    "section": [("load_id", "bigint"), ("course_id", "varchar(8)"), ("sec_id", "varchar(8)"),
                ("semester", "varchar(6)"), ("year", "decimal(4,0)"),
                ("building", "varchar(15)"), ("room_number", "varchar(7)"),
                ("time_slot_id", "varchar(4)")],
    "takes": [("load_id", "bigint"), ("ID", "varchar(5)"), ("course_id", "varchar(8)"),
              ("sec_id", "varchar(8)"), ("semester", "varchar(6)"), ("year", "decimal(4,0)"),
              ("grade", "varchar(2)"), ("recorded_at", "timestamp_ntz")],
}


def _read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    df = read_table(spark, data_dir, name)
    if name == "student":
        df = df.withColumn("tot_cred_value", ig.numeric_text_value("tot_cred", 38, 0))
    return df


def _tables(spark, data_dir, names=("department", "course", "student", "section", "takes")):
    return {n: _read(spark, data_dir, n) for n in names}


def schema_conformance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Values breaking declared lengths and numeric types, per table and column."""
    t = _tables(spark, data_dir)
    return union_all([ig.conform_schema(t[s.name], s) for s in SPECS])


def not_null_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Student rows lacking the required name."""
    return ig.not_null_violations(read_table(spark, data_dir, "student"), ["name"]) \
             .select("ID", "dept_name", "tot_cred")


def check_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows breaking each CHECK rule; every rule has a row."""
    t = _tables(spark, data_dir, ("department", "course", "student", "section"))
    return union_all([ig.check_violations(t[s.name], s) for s in SPECS if s.checks])


def primary_key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Key values held by several rows or with a NULL part."""
    t = _tables(spark, data_dir)
    return union_all([ig.primary_key_violations(t[s.name], s) for s in SPECS])


def foreign_key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orphan rows and distinct orphan values for every declared reference."""
    t = _tables(spark, data_dir)
    return union_all([ig.foreign_key_violations(t[s.name], t[r.parent], r)
                      for s in SPECS for r in s.refs])


def university_integrity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """One report: not-null, check, key and reference violations per rule."""
    t = _tables(spark, data_dir)
    parts = [ig.not_null_violations(t["student"], ["name"]).agg(
        F.lit("not_null").alias("kind"), F.lit("student_name").alias("rule_name"),
        F.count(F.lit(1)).alias("violating_rows"))]
    for s in SPECS:
        if s.checks:
            parts.append(ig.check_violations(t[s.name], s).select(
                F.lit("check").alias("kind"), "rule_name",
                F.col("violations").alias("violating_rows")))
    for s in SPECS:
        parts.append(ig.primary_key_violations(t[s.name], s).agg(
            F.lit("primary_key").alias("kind"), F.lit(s.name).alias("rule_name"),
            F.coalesce(F.sum("rows"), F.lit(0)).cast("long").alias("violating_rows")))
    for s in SPECS:
        for r in s.refs:
            parts.append(ig.foreign_key_violations(t[s.name], t[r.parent], r).select(
                F.lit("foreign_key").alias("kind"), F.col("fk_name").alias("rule_name"),
                F.col("orphan_rows").alias("violating_rows")))
    return union_all(parts)


def validated_tables(spark: SparkSession, data_dir: str,
                     materialise: bool = False) -> dict[str, DataFrame]:
    """Every raw row of the five tables with ``reason`` (NULL when accepted),
    validated parents first against the accepted parent rows. With
    ``materialise``, each validated table is checkpointed before its
    children use it, so no table is recomputed."""
    raw = {n: read_table(spark, data_dir, n) for n in SPEC}
    accepted: dict[str, DataFrame] = {}
    validated: dict[str, DataFrame] = {}
    for s in SPECS:
        df = raw[s.name]
        if s.numeric_text:
            df = df.withColumn("tot_cred_value", ig.numeric_text_value("tot_cred", 38, 0))
        v = ig.validate_table(df, s, accepted, collapse_copies=s.order is None)
        if "tot_cred_value" in v.columns:
            v = v.drop("tot_cred_value")
        if materialise:
            v = cut_lineage(v)
        validated[s.name] = v
        accepted[s.name] = ig.accepted_rows(v, s, {})
    return validated


def university_load(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Loads the raw tables into validated tables, parents first.

    Returns accepted and rejected row counts per table. Every row of every
    table is validated first; then the target tables are
    (re)created in Spark's catalog under database ``university`` (dropped
    children first, created parents first), accepted rows are written with
    their declared types, and rejected rows go to table ``quarantine`` with
    their table and reason. Each load has a new folder under ``out`` (by
    default scratch space), so the tables hold the last load only and earlier
    files stay as they are.
    """
    out = out or scratch_path(spark, "university_load")
    v = validated_tables(spark, data_dir, materialise=True)
    counts = union_all([
        d.agg(F.lit(n).alias("table_name"),
              F.count_if(F.col("reason").isNull()).alias("accepted"),
              F.count_if(F.col("reason").isNotNull()).alias("rejected"))
        for n, d in v.items()])
    folder = f"{out}/load-{uuid.uuid4().hex[:12]}"
    tables = DECLARED_TYPES | {"quarantine": [("table_name", "string"), ("reason", "string"), ("row", "string")]}
    manage_tables(spark, "university", tables, "drop")
    manage_tables(spark, "university", tables, "create", folder)
    for s in SPECS:
        d = v[s.name]
        acc = ig.accepted_rows(d, s, {"tot_cred": "decimal(3,0)"} if s.numeric_text else {})
        acc.select(*[c for c, _ in DECLARED_TYPES[s.name]]).write.insertInto(
            f"university.{s.name}")
        (d.where(F.col("reason").isNotNull())
         .select(F.lit(s.name).alias("table_name"), "reason",
                 F.to_json(F.struct(*[c for c in d.columns if c != "reason"])).alias("row"))
         .write.insertInto("university.quarantine"))
    return counts


def department_delete(spark: SparkSession, data_dir: str, dept_name: str = "Data Science",
                      out: str | None = None) -> DataFrame:
    """Deletes one department; courses and students referring to it get a
    NULL ``dept_name``. Returns deleted and set-NULL counts per table; new
    versions of the three tables are written under ``out``, by default a new
    scratch folder."""
    out = out or scratch_path(spark, "department_delete")
    dept = read_table(spark, data_dir, "department")
    gone = dept.where(F.col("dept_name") == dept_name)
    kept = dept.where(~F.coalesce(F.col("dept_name") == dept_name, F.lit(False)))
    course = cut_lineage(ig.delete_set_null(read_table(spark, data_dir, "course"), ["dept_name"], gone))
    student = cut_lineage(ig.delete_set_null(read_table(spark, data_dir, "student"), ["dept_name"], gone))
    kept.write.parquet(f"{out}/department")
    course.drop("_set_null").write.parquet(f"{out}/course")
    student.drop("_set_null").write.parquet(f"{out}/student")
    return union_all([
        gone.agg(F.lit("department").alias("table_name"), F.count(F.lit(1)).alias("deleted"),
                 F.lit(0).cast("long").alias("set_null")),
        course.agg(F.lit("course").alias("table_name"), F.lit(0).cast("long").alias("deleted"),
                   F.count_if("_set_null").alias("set_null")),
        student.agg(F.lit("student").alias("table_name"), F.lit(0).cast("long").alias("deleted"),
                    F.count_if("_set_null").alias("set_null")),
    ])


def department_merge(spark: SparkSession, data_dir: str, source: str = "Astrophysics",
                     target: str = "Physics", out: str | None = None) -> DataFrame:
    """Moves the courses and students of one department to another and drops it once it is empty.

    Every moved row is rechecked against the declared rules; one that breaks
    any is refused, stays in ``source`` and keeps that department alive.
    Returns rows per table and outcome, or none if either department is
    missing or both are the same: then nothing changes. New versions of the
    three tables, and the refused rows with their reason under ``refused``,
    are written under ``out``, by default a new scratch folder.
    """
    out = out or scratch_path(spark, "department_merge")
    tables = _tables(spark, data_dir, ("department", "course", "student"))
    dept = tables["department"]
    both = dept.where(F.col("dept_name").isin(source, target)).select("dept_name").distinct().count() == 2
    outcome = (F.when(F.col("_refused").isNull(), "moved").when(F.col("_refused").startswith("not_null:"), "no_name")
               .when(F.col("_refused").startswith("check:"), "check").otherwise("bad_value"))
    outcomes = []
    for name in ("course", "student"):
        moved = cut_lineage(ig.checked_update(
            tables[name], {"dept_name": F.lit(target)}, (F.col("dept_name") == source) & F.lit(both), SPEC[name], tables))
        moved = moved.drop("tot_cred_value")
        moved.drop("_hit", "_refused").write.parquet(f"{out}/{name}")
        (moved.where(F.col("_refused").isNotNull()).drop("_hit").withColumnRenamed("_refused", "reason")
         .write.parquet(f"{out}/refused/{name}"))
        outcomes.append(moved.where("_hit").groupBy(F.lit(name).alias("table_name"), outcome.alias("outcome"))
                        .agg(F.count("*").alias("rows")))
    emptied = both and union_all(outcomes).where("outcome <> 'moved'").isEmpty()
    gone = F.coalesce(F.col("dept_name") == source, F.lit(False)) & F.lit(emptied)
    dept.where(~gone).write.parquet(f"{out}/department")
    fate = dept.where((F.col("dept_name") == source) & F.lit(both)).select(
        F.lit("department").alias("table_name"), F.lit("deleted" if emptied else "kept").alias("outcome"),
        F.lit(1).cast("long").alias("rows")).distinct()
    return union_all([*outcomes, fate])


def course_delete_cascade(spark: SparkSession, data_dir: str, course_id: str = "GEN-100",
                          out: str | None = None) -> DataFrame:
    """Deletes one course with its sections and their enrolments (ON DELETE
    CASCADE). Returns removed and remaining rows per table; what remains is
    written under ``out``, by default a new scratch folder."""
    out = out or scratch_path(spark, "course_delete_cascade")
    course = read_table(spark, data_dir, "course")
    section = read_table(spark, data_dir, "section")
    takes = read_table(spark, data_dir, "takes")
    hit = F.coalesce(F.col("course_id") == course_id, F.lit(False))
    gone_courses = course.where(hit)
    sec_left, sec_gone = ig.delete_cascade(section, ["course_id"], gone_courses, ["course_id"])
    key = ["course_id", "sec_id", "semester", "year"]
    takes_left, takes_gone = ig.delete_cascade(takes, key, sec_gone, key)
    course.where(~hit).write.parquet(f"{out}/course")
    sec_left.write.parquet(f"{out}/section")
    takes_left.write.parquet(f"{out}/takes")

    def count(name, df, removed):
        return df.agg(F.lit(name).alias("table_name"),
                      F.count_if(removed).alias("deleted"),
                      F.count_if(~removed).alias("remaining"))
    gone_keys = sec_gone.select(*key).distinct().withColumn("_gone", F.lit(True))
    takes_flag = takes.join(gone_keys, key, "left")
    return union_all([
        count("course", course, hit),
        count("section", section, hit),
        count("takes", takes_flag, F.coalesce(F.col("_gone"), F.lit(False))),
    ])


def university_purge(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Deletes every row that breaks a declared check, and what depends on it.

    Returns deleted, emptied and remaining rows per table. New versions of all
    five tables are written under ``out``, by default a new scratch folder.
    """
    out = out or scratch_path(spark, "university_purge")
    tables = _tables(spark, data_dir)
    purged = ig.follow_deletes(tables, SPECS)
    for name, rows in purged.items():
        rows.where("not _removed").drop("_removed", "_set_null", "tot_cred_value").write.parquet(f"{out}/{name}")
    return union_all([rows.agg(F.lit(name).alias("table_name"), F.count_if("_removed").alias("deleted"),
                               F.count_if(F.expr("_set_null and not _removed")).alias("set_null"),
                               F.count_if(~F.col("_removed")).alias("remaining"))
                      for name, rows in purged.items()])


# -------------------------------------------------- functional dependencies

def fd_violations(spark: SparkSession, data_dir: str, table: str = "section",
                  a: str = "room_number", b: str = "building") -> DataFrame:
    """Determinant values of ``a`` that map to two or more ``b`` values."""
    return ig.fd_violations(read_table(spark, data_dir, table), a, b)


def fd_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every registered dependency checked against its table's stored rows."""
    tables = {n: read_table(spark, data_dir, n) for n in ("section", "student", "takes", "course")}
    return ig.fd_audit(tables, read_table(spark, data_dir, "func_dep"))


def fd_discovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """How nearly each column of the five tables determines each other one,
    and whether that dependency is registered; load order and time of record
    are left out."""
    tables = {n: read_table(spark, data_dir, n).drop("load_id", "recorded_at") for n in SPEC}
    rules = (read_table(spark, data_dir, "func_dep").select("table_name", "a", "b").distinct()
             .withColumn("_registered", F.lit(True)))
    return (ig.fd_strength(tables).join(rules, ["table_name", "a", "b"], "left")
            .withColumn("registered", F.coalesce("_registered", F.lit(False))).drop("_registered"))


def _stored_and_batch(section: DataFrame, share: str = "0.8") -> tuple[DataFrame, DataFrame]:
    """The first floor(share * n) rows by load order, and the rest."""
    return split_at_share(section, "load_id", share)


def fd_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incoming section rows whose room is stored in another building."""
    stored, incoming = _stored_and_batch(read_table(spark, data_dir, "section"))
    return ig.fd_conflicts(stored, incoming, "room_number", "building") \
             .select("load_id", "room_number", "building")


def _section_rules(spark: SparkSession, data_dir: str) -> list[tuple[str, str]]:
    return [(a, b) for t, a, b in ig.rules_for(read_table(spark, data_dir, "func_dep"))
            if t == "section"]


def fd_checked_insert(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Conflicting batch rows per section rule; the stored rows and the batch
    are written under ``out``, by default a new scratch folder, only when every
    count is zero, otherwise the counts are."""
    out = out or scratch_path(spark, "fd_checked_insert")
    section = read_table(spark, data_dir, "section")
    stored, batch = _stored_and_batch(section)
    rules = _section_rules(spark, data_dir)
    counts = cut_lineage(union_all([
        ig.fd_batch_conflicts(stored, batch, a, b).agg(
            F.lit("section").alias("table_name"), F.lit(a).alias("a"), F.lit(b).alias("b"),
            F.count(F.lit(1)).alias("conflicting_rows"))
        for a, b in rules]))
    if counts.where(F.col("conflicting_rows") > 0).isEmpty():
        stored.unionByName(batch).write.parquet(f"{out}/section")
    else:
        counts.write.parquet(f"{out}/refusal")
    return counts


def fd_insert_replay(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Which section rows survive one-at-a-time insertion in load order under
    all registered section rules. Accepted rows become the new section table
    under ``out``, by default a new scratch folder, and rejected rows are
    written with the first broken rule."""
    out = out or scratch_path(spark, "fd_insert_replay")
    section = read_table(spark, data_dir, "section")
    decided = cut_lineage(ig.fd_replay(section, _section_rules(spark, data_dir), "load_id"))
    decided.where("accepted").drop("accepted", "broken_rule").write.parquet(f"{out}/section")
    decided.where(~F.col("accepted")).drop("accepted").write.parquet(f"{out}/rejected")
    return decided.select("load_id", "accepted")


# ----------------------------------------------------------- reference SQL

def _length_checks() -> str:
    parts = []
    for s in SPECS:
        for c, n in s.lengths.items():
            parts.append(f"SELECT '{s.name}' t, '{c}' c, 'too_long' p, "
                         f"count(*) FILTER (WHERE length(\"{c}\") > {n}) n FROM {s.name}")
    return "\nUNION ALL ".join(parts)


SCHEMA_CONFORMANCE_SQL = f"""
WITH tc AS (SELECT regexp_replace(tot_cred, '^\\s+|\\s+$', '', 'g') v FROM student),
p AS (
{_length_checks()}
UNION ALL SELECT 'student', 'tot_cred', 'not_number',
  count(*) FILTER (WHERE v IS NOT NULL AND NOT regexp_full_match(v, '-?[0-9]+')) FROM tc
UNION ALL SELECT 'student', 'tot_cred', 'out_of_range',
  count(*) FILTER (WHERE regexp_full_match(v, '-?[0-9]+') AND length(ltrim(v, '-')) > 3) FROM tc
)
SELECT t AS table_name, c AS column_name, p AS problem, n::BIGINT AS rows FROM p WHERE n > 0
"""

NOT_NULL_VIOLATIONS_SQL = "SELECT ID, dept_name, tot_cred FROM student WHERE name IS NULL"

CHECK_VIOLATIONS_SQL = """
SELECT 'department' table_name, 'department_budget' rule_name,
       count(*) FILTER (WHERE NOT coalesce(budget > 0, true))::BIGINT violations FROM department
UNION ALL SELECT 'course', 'course_credits',
       count(*) FILTER (WHERE NOT coalesce(credits > 0, true)) FROM course
UNION ALL SELECT 'student', 'student_tot_cred', count(*) FILTER (WHERE NOT coalesce(
       CASE WHEN regexp_full_match(regexp_replace(tot_cred, '^\\s+|\\s+$', '', 'g'), '-?[0-9]+')
            THEN TRY_CAST(regexp_replace(tot_cred, '^\\s+|\\s+$', '', 'g') AS DECIMAL(38,0)) END >= 0,
       true)) FROM student
UNION ALL SELECT 'section', 'section_semester', count(*) FILTER (WHERE NOT coalesce(
       semester IN ('Fall', 'Winter', 'Spring', 'Summer'), true)) FROM section
UNION ALL SELECT 'section', 'section_year', count(*) FILTER (WHERE NOT coalesce(
       year > 1701 AND year < 2100, true)) FROM section
"""

PRIMARY_KEY_VIOLATIONS_SQL = """
SELECT 'department' table_name, [dept_name] key_values, count(*)::BIGINT rows FROM department
  GROUP BY dept_name HAVING count(*) > 1 OR dept_name IS NULL
UNION ALL SELECT 'course', [course_id], count(*) FROM course
  GROUP BY course_id HAVING count(*) > 1 OR course_id IS NULL
UNION ALL SELECT 'student', [ID], count(*) FROM student GROUP BY ID HAVING count(*) > 1 OR ID IS NULL
UNION ALL SELECT 'section', [course_id, sec_id, semester, CAST(year AS VARCHAR)], count(*)
  FROM section GROUP BY course_id, sec_id, semester, year
  HAVING count(*) > 1 OR course_id IS NULL OR sec_id IS NULL OR semester IS NULL OR year IS NULL
UNION ALL SELECT 'takes', [ID, course_id, sec_id, semester, CAST(year AS VARCHAR)], count(*)
  FROM takes GROUP BY ID, course_id, sec_id, semester, year
  HAVING count(*) > 1 OR ID IS NULL OR course_id IS NULL OR sec_id IS NULL OR semester IS NULL
      OR year IS NULL
"""

_FK_ORPHANS = {
    "course_department": "SELECT dept_name k FROM course c WHERE dept_name IS NOT NULL AND NOT EXISTS "
                         "(SELECT 1 FROM department d WHERE d.dept_name = c.dept_name)",
    "student_department": "SELECT dept_name k FROM student c WHERE dept_name IS NOT NULL AND NOT EXISTS "
                          "(SELECT 1 FROM department d WHERE d.dept_name = c.dept_name)",
    "section_course": "SELECT course_id k FROM section s WHERE course_id IS NOT NULL AND NOT EXISTS "
                      "(SELECT 1 FROM course c WHERE c.course_id = s.course_id)",
    "takes_section": "SELECT (course_id, sec_id, semester, year) k FROM takes t WHERE course_id IS NOT NULL "
                     "AND sec_id IS NOT NULL AND semester IS NOT NULL AND year IS NOT NULL AND NOT EXISTS "
                     "(SELECT 1 FROM section s WHERE s.course_id = t.course_id AND s.sec_id = t.sec_id "
                     "AND s.semester = t.semester AND s.year = t.year)",
    "takes_student": "SELECT ID k FROM takes t WHERE ID IS NOT NULL AND NOT EXISTS "
                     "(SELECT 1 FROM student s WHERE s.ID = t.ID)",
}

FOREIGN_KEY_VIOLATIONS_SQL = "\nUNION ALL ".join(
    f"SELECT '{n}' fk_name, count(*)::BIGINT orphan_rows, count(DISTINCT k)::BIGINT orphan_keys "
    f"FROM ({q})" for n, q in _FK_ORPHANS.items())

UNIVERSITY_INTEGRITY_AUDIT_SQL = f"""
SELECT 'not_null' kind, 'student_name' rule_name, count(*)::BIGINT violating_rows
  FROM student WHERE name IS NULL
UNION ALL SELECT 'check', rule_name, violations FROM ({CHECK_VIOLATIONS_SQL})
UNION ALL SELECT 'primary_key', t, coalesce(sum(rows), 0)::BIGINT FROM (
  SELECT * FROM (VALUES ('department'), ('course'), ('student'), ('section'), ('takes')) v(t)
  LEFT JOIN ({PRIMARY_KEY_VIOLATIONS_SQL}) p ON p.table_name = v.t) GROUP BY t
UNION ALL SELECT 'foreign_key', fk_name, orphan_rows FROM ({FOREIGN_KEY_VIOLATIONS_SQL})
"""

DEPARTMENT_DELETE_SQL = """
SELECT 'department' table_name, count(*) FILTER (WHERE dept_name = 'Data Science')::BIGINT deleted,
       0::BIGINT set_null FROM department
UNION ALL SELECT 'course', 0, count(*) FILTER (WHERE dept_name = 'Data Science') FROM course
UNION ALL SELECT 'student', 0, count(*) FILTER (WHERE dept_name = 'Data Science') FROM student
"""

DEPARTMENT_MERGE_SQL = """
WITH both_there AS (SELECT count(DISTINCT dept_name) = 2 AS ok FROM department
                    WHERE dept_name IN ('Astrophysics', 'Physics')),
s AS (SELECT *, regexp_replace(tot_cred, '^\\s+|\\s+$', '', 'g') v FROM student),
o AS (
SELECT 'course' AS table_name,
       CASE WHEN length(course_id) > 8 OR length(title) > 50 THEN 'bad_value'
            WHEN credits <= 0 THEN 'check' ELSE 'moved' END AS outcome
FROM course, both_there WHERE ok AND dept_name = 'Astrophysics'
UNION ALL
SELECT 'student',
       CASE WHEN length(ID) > 5 OR length(name) > 20 OR NOT regexp_full_match(v, '-?[0-9]+')
                 OR length(ltrim(v, '-')) > 3 THEN 'bad_value'
            WHEN name IS NULL THEN 'no_name'
            WHEN TRY_CAST(v AS DECIMAL(38,0)) < 0 THEN 'check' ELSE 'moved' END
FROM s, both_there WHERE ok AND dept_name = 'Astrophysics')
SELECT table_name, outcome, count(*) AS rows FROM o GROUP BY ALL
UNION ALL
SELECT 'department', CASE WHEN EXISTS (FROM o WHERE outcome <> 'moved') THEN 'kept' ELSE 'deleted' END, 1
FROM both_there WHERE ok
"""

COURSE_DELETE_CASCADE_SQL = """
WITH gs AS (SELECT * FROM section WHERE course_id = 'GEN-100'),
gt AS (SELECT t.load_id FROM takes t WHERE EXISTS (SELECT 1 FROM gs WHERE gs.course_id = t.course_id
       AND gs.sec_id = t.sec_id AND gs.semester = t.semester AND gs.year = t.year))
SELECT 'course' table_name, count(*) FILTER (WHERE course_id = 'GEN-100')::BIGINT deleted,
       count(*) FILTER (WHERE course_id IS DISTINCT FROM 'GEN-100')::BIGINT remaining FROM course
UNION ALL SELECT 'section', (SELECT count(*) FROM gs), count(*) - (SELECT count(*) FROM gs) FROM section
UNION ALL SELECT 'takes', (SELECT count(*) FROM gt), count(*) - (SELECT count(*) FROM gt) FROM takes
"""

UNIVERSITY_PURGE_SQL = """
WITH d AS (SELECT dept_name, NOT coalesce(budget > 0, true) AS gone FROM department),
dg AS (SELECT dept_name FROM d WHERE dept_name IS NOT NULL GROUP BY dept_name HAVING bool_and(gone)),
c AS (SELECT *, NOT coalesce(credits > 0, true) AS gone FROM course),
s AS (SELECT *, NOT coalesce(CASE WHEN regexp_full_match(regexp_replace(tot_cred, '^\\s+|\\s+$', '', 'g'), '-?[0-9]+')
      THEN TRY_CAST(regexp_replace(tot_cred, '^\\s+|\\s+$', '', 'g') AS DECIMAL(38,0)) END >= 0, true) AS gone
      FROM student),
cg AS (SELECT course_id FROM c WHERE course_id IS NOT NULL GROUP BY course_id HAVING bool_and(gone)),
sg AS (SELECT ID FROM s WHERE ID IS NOT NULL GROUP BY ID HAVING bool_and(gone)),
e AS (SELECT *, NOT coalesce(semester IN ('Fall', 'Winter', 'Spring', 'Summer'), true)
             OR NOT coalesce(year > 1701 AND year < 2100, true)
             OR EXISTS (SELECT 1 FROM cg WHERE cg.course_id = section.course_id) AS gone FROM section),
eg AS (SELECT course_id, sec_id, semester, year FROM e GROUP BY ALL HAVING bool_and(gone)),
t AS (SELECT EXISTS (SELECT 1 FROM eg WHERE eg.course_id = takes.course_id AND eg.sec_id = takes.sec_id
                     AND eg.semester = takes.semester AND eg.year = takes.year)
             OR EXISTS (SELECT 1 FROM sg WHERE sg.ID = takes.ID) AS gone FROM takes),
r AS (SELECT 'department' AS table_name, gone, false AS emptied FROM d
      UNION ALL SELECT 'course', gone, EXISTS (SELECT 1 FROM dg WHERE dg.dept_name = c.dept_name) FROM c
      UNION ALL SELECT 'student', gone, EXISTS (SELECT 1 FROM dg WHERE dg.dept_name = s.dept_name) FROM s
      UNION ALL SELECT 'section', gone, false FROM e UNION ALL SELECT 'takes', gone, false FROM t)
SELECT table_name, count(*) FILTER (WHERE gone) AS deleted, count(*) FILTER (WHERE emptied AND NOT gone) AS set_null,
       count(*) FILTER (WHERE NOT gone) AS remaining
FROM r GROUP BY table_name
"""

_COLUMNS = {t: [c for c, _ in cols if c not in ("load_id", "recorded_at")] for t, cols in DECLARED_TYPES.items()}

FD_DISCOVERY_SQL = "\nUNION ALL ".join(f"""
SELECT '{t}' AS table_name, '{a}' AS a, '{b}' AS b, count(*)::BIGINT AS determinants,
       coalesce(sum(n - most), 0)::BIGINT AS removals,
       EXISTS (SELECT 1 FROM func_dep WHERE table_name = '{t}' AND a = '{a}' AND b = '{b}') AS registered
FROM (SELECT x, sum(n) AS n, max(n) AS most FROM (
  SELECT {a} AS x, {b} AS y, count(*) AS n FROM {t} WHERE {a} IS NOT NULL GROUP BY ALL) GROUP BY x)"""
    for t, cols in _COLUMNS.items() for a in cols for b in cols if a != b)

FD_VIOLATIONS_SQL = """
SELECT room_number determinant, count(DISTINCT coalesce(building, chr(0)))::BIGINT distinct_b,
       count(*)::BIGINT rows
FROM section WHERE room_number IS NOT NULL GROUP BY room_number
HAVING count(DISTINCT coalesce(building, chr(0))) >= 2
"""

_STORED = """
  SELECT *, row_number() OVER (ORDER BY load_id) - 1 AS pos,
         floor(0.8 * count(*) OVER ()) AS cut FROM section
"""

FD_CONFLICTS_SQL = f"""
WITH s AS ({_STORED})
SELECT i.load_id, i.room_number, i.building FROM s i
WHERE i.pos >= i.cut AND i.room_number IS NOT NULL AND EXISTS (
  SELECT 1 FROM s o WHERE o.pos < o.cut AND o.room_number = i.room_number
  AND o.building IS DISTINCT FROM i.building)
"""

FD_CHECKED_INSERT_SQL = f"""
WITH s AS ({_STORED}), r AS (SELECT DISTINCT a, b FROM func_dep WHERE table_name = 'section')
SELECT 'section' table_name, r.a, r.b, (
  SELECT count(*) FROM s i WHERE i.pos >= i.cut AND
    CASE r.a WHEN 'room_number' THEN EXISTS (SELECT 1 FROM s o WHERE o.room_number = i.room_number
                 AND o.building IS DISTINCT FROM i.building)
             WHEN 'building' THEN EXISTS (SELECT 1 FROM s o WHERE o.building = i.building
                 AND o.room_number IS DISTINCT FROM i.room_number)
             WHEN 'sec_id' THEN EXISTS (SELECT 1 FROM s o WHERE o.sec_id = i.sec_id
                 AND o.course_id IS DISTINCT FROM i.course_id) END)::BIGINT conflicting_rows
FROM r
"""
