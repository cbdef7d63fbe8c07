"""Comparison of Spark results with rows computed by DuckDB."""

import math
import os
from decimal import Decimal

import duckdb

TABLES = [
    "history_events", "entity_terms", "department", "course", "student", "section",
    "takes", "func_dep", "bank_contacts", "essays", "songs", "fare_pages", "word_tags",
]


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.9g}") if abs(v) >= 1e-9 else 0.0
    if isinstance(v, Decimal):
        return _norm(float(v))
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def rows_of(df):
    return sorted((tuple(_norm(v) for v in r) for r in df.collect()), key=repr)


def duck_rows(data_dir, sql):
    con = duckdb.connect()
    for t in TABLES:
        p = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(p):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    out = con.execute(sql).fetchall()
    return sorted((tuple(_norm(v) for v in r) for r in out), key=repr)


def assert_same(df, data_dir, sql):
    got = rows_of(df)
    want = duck_rows(data_dir, sql)
    assert len(got) == len(want), (len(got), len(want))
    assert got == want
