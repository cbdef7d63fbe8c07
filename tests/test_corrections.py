"""Known answers for rows at the edge of a rule; all input is made up for the tests."""

from pyspark.sql import functions as F

from tessera.functions import leading_year
from tessera.operators.changes import change_feed
from tessera.operators.integrity import fd_audit
from tessera.plans import university
from tessera.streaming.jobs import coarsen


def test_year_must_fill_the_text(spark):
    dates = spark.createDataFrame([("1945",), ("1945\n",), ("-300/02",), ("x",)], "d string")
    assert [r[0] for r in dates.select(leading_year("d")).collect()] == [1945, None, -300, None]


def test_change_feed_leaves_out_stored_rows_without_key(spark):
    schema = "k int, load_id int, grade string"
    before = spark.createDataFrame([(1, 1, "A"), (None, 2, "B"), (3, 3, "C")], schema)
    after = spark.createDataFrame([(1, 5, "F"), (None, 2, "B"), (3, 3, "C"), (None, 6, "D"), (4, 7, "E")], schema)
    feed = change_feed(before, after, ["k"], "load_id", ["grade"]).select("k", "load_id", "op", "old_grade")
    assert sorted(map(tuple, feed.collect()), key=lambda r: r[1]) == [
        (1, 5, "update", "A"), (None, 6, "insert", None), (4, 7, "insert", None)]


def test_audit_has_a_row_for_rules_without_columns(spark):
    t = spark.createDataFrame([(1, 1), (1, 2)], "a int, b int")
    rules = spark.createDataFrame([("t", "a", "b"), ("t", "a", "gone")], "table_name string, a string, b string")
    assert sorted(map(tuple, fd_audit({"t": t}, rules).collect())) == [("t", "a", "b", 1, 1, 2), ("t", "a", "gone", 0, 0, 0)]


def test_second_load_replaces_the_first(spark, sf001, tmp_path):
    def sizes():
        university.university_load(spark, sf001, str(tmp_path))
        tables = ("department", "course", "student", "section", "takes", "quarantine")
        return [spark.table(f"university.{t}").count() for t in tables]

    assert sizes() == sizes()


def test_cells_on_both_sides_of_zero_merge(spark):
    cells = spark.createDataFrame([(0, [x, -x], 1, 1.0, 1.0, 1.0) for x in (-5, -1, 0, 3)],
                                  "colour int, cell array<bigint>, weight bigint, sq_norm double, s0 double, s1 double")
    merged = coarsen(cells, 1, 2)
    assert merged.select(F.count("*"), F.sum("weight")).first()[:] == (1, 4)
