"""Integrity operators against brute-force versions on small made-up rows
and on the section table."""

import os

import pandas as pd
from pyspark.sql import functions as F

from tessera.operators import integrity as ig
from tessera.plans import university


def brute_replay(rows, rules):
    accepted, out = [], {}
    for r in sorted(rows, key=lambda r: r["load_id"]):
        ok = True
        for a, b in rules:
            if r[a] is None:
                continue
            for s in accepted:
                if s[a] == r[a] and s[b] != r[b]:
                    ok = False
        out[r["load_id"]] = ok
        if ok:
            accepted.append(r)
    return out


def test_replay_two_rules(spark):
    # made-up rows: a -> b and c -> d, starting from an empty table
    rows = [(1, "1", "x", "10", "p"), (2, "1", "y", "20", "q"), (3, "2", "z", "20", "r"),
            (4, None, "w", "10", "p"), (5, "2", None, "30", "s")]
    df = spark.createDataFrame(rows, "load_id long, a string, b string, c string, d string")
    got = {r.load_id: r.accepted for r in
           ig.fd_replay(df, [("a", "b"), ("c", "d")], "load_id").collect()}
    assert got == {1: True, 2: False, 3: True, 4: True, 5: False}


def test_replay_of_repeated_rows(spark):
    # made-up rows: repeats, also with missing values, before and after the rows that contradict them
    rows = [(i, *v) for i, v in enumerate([
        ("x", 1, "p", 1), ("x", 2, "q", 1), ("x", 1, "p", 1), ("y", None, "p", 1), ("y", 3, "p", 1),
        ("y", None, "p", 1), (None, 4, "p", 2), (None, 5, None, 6), (None, 5, None, 6), ("x", 2, "q", 1)])]
    df = spark.createDataFrame(rows, "load_id long, a string, b int, c string, d int")
    got = sorted((r.load_id, r.accepted) for r in ig.fd_replay(df, [("a", "b"), ("c", "d")], "load_id").collect())
    assert got == list(enumerate([True, False, True, True, False, True, False, True, True, False]))


def test_replay_matches_brute_force_on_sections(spark, sf001):
    sec = spark.read.parquet(os.path.join(sf001, "section.parquet"))
    rules = university._section_rules(spark, sf001)
    got = {r.load_id: r.accepted for r in ig.fd_replay(sec, rules, "load_id").collect()}
    rows = [r.asDict() for r in sec.collect()]
    assert got == brute_replay(rows, rules)


def test_batch_conflicts_within_batch(spark):
    # made-up rows: stored room 1 in W; the batch holds room 2 twice with two buildings
    stored = spark.createDataFrame([("1", "W")], "room string, building string")
    batch = spark.createDataFrame([("1", "W"), ("2", "A"), ("2", "B"), (None, "C")],
                                  "room string, building string")
    got = sorted(tuple(r) for r in ig.fd_batch_conflicts(stored, batch, "room", "building").collect())
    assert got == [("2", "A"), ("2", "B")]


def test_university_load_counts_add_up(spark, sf001):
    res = {r.table_name: (r.accepted, r.rejected)
           for r in university.university_load(spark, sf001).collect()}
    for t in ["department", "course", "student", "section", "takes"]:
        n = spark.read.parquet(os.path.join(sf001, f"{t}.parquet")).count()
        assert sum(res[t]) == n


def test_university_load_brute_force(spark, sf001):
    """Accepted sections and takes follow the declared rules, checked in pandas."""
    v = university.validated_tables(spark, sf001)
    acc = {t: v[t].where(F.col("reason").isNull()).toPandas() for t in v}
    sec = acc["section"]
    assert not sec.duplicated(["course_id", "sec_id", "semester", "year"]).any()
    assert sec.course_id.isin(acc["course"].course_id).all()
    assert sec.semester.isin(["Fall", "Winter", "Spring", "Summer"]).all()
    tk = acc["takes"]
    assert tk.ID.isin(acc["student"].ID).all()
    keys = set(map(tuple, sec[["course_id", "sec_id", "semester", "year"]].astype(str).values))
    assert all(k in keys for k in map(tuple, tk[["course_id", "sec_id", "semester", "year"]]
                                      .astype(str).values))
    assert (tk.grade.dropna().str.len() <= 2).all()
    st = acc["student"]
    assert st.name.notna().all() and not st.ID.duplicated().any()


def test_load_writes_tables(spark, sf001, tmp_out):
    out = os.path.join(tmp_out, "load")
    res = university.university_load(spark, sf001, out=out)
    counts = {r.table_name: r.accepted for r in res.collect()}
    assert spark.table("university.takes").count() == counts["takes"]
    q = spark.table("university.quarantine")
    assert q.count() == sum(r.rejected for r in res.collect())
    assert isinstance(pd.DataFrame(), pd.DataFrame)


def _pandas_load(sf):
    """The load rules written out row by row in pandas."""
    import re
    t = {n: pd.read_parquet(f"{sf}/{n}.parquet") for n in
         ["department", "course", "student", "section", "takes"]}
    lengths = {"dept_name": 20, "building": 15, "course_id": 8, "title": 50, "ID": 5,
               "name": 20, "sec_id": 8, "semester": 6, "room_number": 7, "time_slot_id": 4,
               "grade": 2}
    keys = {"department": ["dept_name"], "course": ["course_id"], "student": ["ID"],
            "section": ["course_id", "sec_id", "semester", "year"],
            "takes": ["ID", "course_id", "sec_id", "semester", "year"]}
    acc = {}
    out = {}

    def isnull(v):
        return v is None or (isinstance(v, float) and v != v)

    for name in ["department", "course", "student", "section", "takes"]:
        df = t[name]
        ok = []
        for row in df.to_dict("records"):
            good = True
            for c, n in lengths.items():
                if c in row and not isnull(row[c]) and len(row[c]) > n:
                    good = False
            if any(isnull(row[k]) for k in keys[name]):
                good = False
            if name == "department" and not isnull(row["budget"]) and not row["budget"] > 0:
                good = False
            if name == "course" and not isnull(row["credits"]) and not row["credits"] > 0:
                good = False
            if name == "student":
                if isnull(row["name"]):
                    good = False
                tc = row["tot_cred"]
                if not isnull(tc):
                    s = tc.strip()
                    if not re.fullmatch(r"-?[0-9]+", s) or len(s.lstrip("-")) > 3 or int(s) < 0:
                        good = False
            if name == "section":
                if row["semester"] not in ("Fall", "Winter", "Spring", "Summer"):
                    good = False
                if not isnull(row["year"]) and not (1701 < row["year"] < 2100):
                    good = False
            if name in ("course", "student") and not isnull(row["dept_name"]):
                if row["dept_name"] not in acc["department"]:
                    good = False
            if name == "section" and row["course_id"] not in acc["course"]:
                good = False
            if name == "takes":
                if row["ID"] not in acc["student"]:
                    good = False
                k = (row["course_id"], row["sec_id"], row["semester"], row["year"])
                if k not in acc["section"]:
                    good = False
            ok.append(good)
        df = df.assign(_ok=ok)
        valid = df[df._ok]
        if name in ("section", "takes"):
            first = valid.sort_values("load_id").drop_duplicates(keys[name])
            accepted = first
        else:
            cols = [c for c in df.columns if c != "_ok"]
            distinct = df.drop_duplicates(cols).groupby(keys[name][0]).size()
            good_keys = set(distinct[distinct == 1].index)
            accepted = valid[valid[keys[name][0]].isin(good_keys)].drop_duplicates(cols)
        if name == "section":
            acc[name] = set(map(tuple, accepted[keys[name]].values))
        else:
            acc[name] = set(accepted[keys[name][0]]) if len(keys[name]) == 1 else None
        out[name] = (len(accepted), len(df) - len(accepted))
    return out


def test_university_load_matches_rules(spark, sf001, odd_dir):
    for folder in (sf001, odd_dir):
        got = {r.table_name: (r.accepted, r.rejected)
               for r in university.university_load(spark, folder).collect()}
        assert got == _pandas_load(folder)


def test_fd_audit_brute_force(spark, sf001):
    rules = pd.read_parquet(f"{sf001}/func_dep.parquet").drop_duplicates()
    want = {}
    for t, a, b in rules.itertuples(index=False):
        if t == "func_dep":
            continue
        df = pd.read_parquet(f"{sf001}/{t}.parquet")
        df = df[df[a].notna()]
        nb = df.assign(_b=df[b].astype(object).where(df[b].notna(), "\0")) \
               .groupby(a)["_b"].nunique()
        rows = df.groupby(a).size()
        bad = nb[nb >= 2].index
        want[(t, a, b)] = (len(nb), len(bad), int(rows[bad].sum()))
    got = {(r.table_name, r.a, r.b): (r.determinants, r.violating_determinants, r.violating_rows)
           for r in university.fd_audit(spark, sf001).collect()}
    assert got == want
