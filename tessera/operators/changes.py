"""Table changes as functions from DataFrames to a new DataFrame.

Plain Parquet has no UPDATE or MERGE, so each change computes the new
version of the table and the caller writes it to a new path. Changes keyed
on a table key are written as aggregates (``min_by``/``max_by``), which
reduce rows per key inside each map task before the shuffle.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.operators.relational import first_by

# Consecutive order numbers of one key that are merged in one task.
ORDER_BLOCK = 1_000_000


def insert_ignore(target: DataFrame, rows: DataFrame, key: Sequence[str], order: str) -> DataFrame:
    """``INSERT ... ON CONFLICT DO NOTHING``: rows are inserted in ``order``;
    a row whose complete key is stored or inserted earlier is skipped, and
    a row with a NULL key part never conflicts."""
    fresh = first_by(rows, key, order)
    complete = F.lit(True)
    for k in key:
        complete = complete & F.col(k).isNotNull()
    stored_keys = target.where(complete).select(*key)
    return target.unionByName(fresh.join(stored_keys, list(key), "left_anti"))


def upsert(target: DataFrame, rows: DataFrame, key: Sequence[str], order: str,
           strict: bool = False) -> DataFrame:
    """Each row is one insert-or-update statement applied in ``order``: a
    complete key ends with the values of its last statement; rows with a
    NULL key part are each inserted.

    With ``strict`` the rows form a single statement, which may touch a
    stored row only once: a complete key repeated within ``rows`` raises.
    """
    if strict:
        complete = F.lit(True)
        for k in key:
            complete = complete & F.col(k).isNotNull()
        repeated = rows.where(complete).groupBy(*key).count().where(F.col("count") > 1)
        if repeated.limit(1).count():
            raise ValueError("a single upsert statement touches the same row twice")
    return first_by(target.unionByName(rows), key, order, last=True)


def _merge_newer(rows: DataFrame, by: Sequence[str], order: str, values: Sequence[str]) -> DataFrame:
    """Merges the rows of each group, given in ``order``, into one.

    ``_seen`` is the latest version so far. Each column of ``values`` holds the
    value last set and its version, which counts if later than all before.
    """
    before = F.max("_seen").over(Window.partitionBy(*by).orderBy(order).rowsBetween(Window.unboundedPreceding, -1))
    rows = rows.withColumn("_before", before)
    return (rows.withColumns({v: F.when(F.col("_before").isNull() | (F.col(v)["version"] > F.col("_before")), F.col(v))
                              for v in values})
            .groupBy(*by).agg(F.min(order).alias(order), F.max("_seen").alias("_seen"),
                              *[F.max(v).alias(v) for v in values]))


def upsert_newer(target: DataFrame, rows: DataFrame, key: Sequence[str], order: str, version: str,
                 values: Sequence[str]) -> DataFrame:
    """Upsert under a condition: a stored row changes only if the arriving ``version`` is later.

    Each row is one statement, applied in ``order`` after the rows of
    ``target``. It then sets ``version``, and those of ``values`` that it has;
    a NULL keeps the stored value. ``order`` stays that of the key's first row.
    Rows with a NULL key part are each inserted. Returns the named columns.

    A key's rows are merged in blocks of ``ORDER_BLOCK`` order numbers and then
    across blocks, so a key with very many rows is spread over tasks.
    """
    columns = [order, *key, version, *values]
    rows = target.select(*columns).unionByName(rows.select(*columns))
    complete = F.lit(True)
    for k in key:
        complete = complete & F.col(k).isNotNull()
    staged = rows.where(complete).select(
        *key, order, F.floor(F.col(order) / ORDER_BLOCK).alias("_block"), F.col(version).alias("_seen"),
        *[F.when(F.col(v).isNotNull(), F.struct(F.col(version).alias("version"), F.col(v).alias("value"))).alias(v)
          for v in values])
    merged = _merge_newer(_merge_newer(staged, [*key, "_block"], order, values), key, order, values)
    merged = merged.select(order, *key, F.col("_seen").alias(version), *[F.col(v)["value"].alias(v) for v in values])
    return merged.unionByName(rows.where(~complete))


def update_rows(target: DataFrame, set_exprs: dict[str, Column],
                where: Column | None = None, flag: str | None = None) -> DataFrame:
    """Sets columns on rows where ``where`` is TRUE, keeps the rest, in one
    projection. With ``flag``, adds whether the row's values changed."""
    hit = F.coalesce(where, F.lit(False)) if where is not None else F.lit(True)
    cols = []
    for c in target.columns:
        if c in set_exprs:
            cols.append(F.when(hit, set_exprs[c]).otherwise(F.col(c)).alias(c))
        else:
            cols.append(F.col(c))
    if flag:
        changed = F.lit(False)
        for c, e in set_exprs.items():
            changed = changed | (hit & ~e.eqNullSafe(F.col(c)))
        cols.append(changed.alias(flag))
    return target.select(*cols)


def update_from(target: DataFrame, source: DataFrame, on: Sequence[str],
                set_cols: dict[str, str], order: str, flag: str = "_updated") -> DataFrame:
    """``UPDATE target SET ... FROM source``: each target row matching a
    source row on ``on`` takes the named source columns; when several source
    rows match, the first by ``order`` is used, so a row changes at most
    once. Adds ``flag`` marking updated rows."""
    one = first_by(source.select(*on, order, *set_cols.values()), on, order)
    src = one.select(*on, *[F.col(v).alias(f"_src_{c}") for c, v in set_cols.items()],
                     F.lit(True).alias(flag))
    joined = target.join(src, list(on), "left")
    hit = F.coalesce(F.col(flag), F.lit(False))
    return joined.select(*[F.when(hit, F.col(f"_src_{c}")).otherwise(F.col(c)).alias(c)
                           if c in set_cols else F.col(c) for c in target.columns],
                         hit.alias(flag))


def delete_rows(target: DataFrame, where: Column) -> tuple[DataFrame, DataFrame]:
    """(remaining, deleted): a row is deleted only where ``where`` is TRUE."""
    hit = F.coalesce(where, F.lit(False))
    return target.where(~hit), target.where(hit)


def delete_using(target: DataFrame, other: DataFrame, on: Sequence[str],
                 keep_matching: bool) -> tuple[DataFrame, DataFrame]:
    """(remaining, deleted) when deletion depends on another table: with
    ``keep_matching`` rows lacking a match are deleted (orphans)."""
    keys = other.select(*on)
    matched = target.join(keys, list(on), "left_semi")
    unmatched = target.join(keys, list(on), "left_anti")
    return (matched, unmatched) if keep_matching else (unmatched, matched)


def with_generated(df: DataFrame, exprs: dict[str, Column]) -> DataFrame:
    """Recomputes derived columns from the row's current values."""
    return df.withColumns(exprs)


def change_feed(before: DataFrame, after: DataFrame, key: Sequence[str], version: str,
                images: Sequence[str]) -> DataFrame:
    """Rows of ``after`` that are new or were touched, with old and new images.

    A row was touched when its ``version`` is newer than that of the same
    complete key in ``before``; a key absent from ``before`` is an insert. So
    is a row with a NULL in its key, unless ``before`` has its ``version``.
    """
    complete = F.lit(True)
    for k in key:
        complete = complete & F.col(k).isNotNull()
    old = before.where(complete).select(
        *key, F.col(version).alias("_old_version"),
        *[F.col(c).alias(f"old_{c}") for c in images])
    loaded = before.where(~complete).select(version)
    joined = after.join(loaded, version, "left_anti").join(old, list(key), "left")
    changed = F.col("_old_version").isNull() | (F.col(version) > F.col("_old_version"))
    return joined.where(changed).withColumn(
        "op", F.when(F.col("_old_version").isNull(), F.lit("insert")).otherwise(F.lit("update")))


def apply_write_rules(rows: DataFrame, steps: Sequence[Callable[[DataFrame], DataFrame]],
                      policy: Column, status: str = "outcome") -> DataFrame:
    """Runs ordered row steps (each may rewrite rows or mark them skipped by
    setting ``_skip``), then a policy every remaining row must meet; NULL
    fails the policy. Adds ``outcome``: written, skipped or refused."""
    out = rows.withColumn("_skip", F.lit(False))
    for step in steps:
        out = step(out)
    outcome = (F.when(F.col("_skip"), F.lit("skipped"))
               .when(F.coalesce(policy, F.lit(False)), F.lit("written"))
               .otherwise(F.lit("refused")))
    return out.withColumn(status, outcome).drop("_skip")


def route_partitions(df: DataFrame, col: str, bounds: Sequence[tuple[str, object, object]],
                     name: str = "partition") -> DataFrame:
    """Labels each row with the range partition holding ``col`` (lower bound
    included, upper excluded), or NULL when none does. Bounds are few, so
    routing is one CASE expression, not a join."""
    expr = None
    for label, lo, hi in bounds:
        cond = (F.col(col) >= F.lit(lo)) & (F.col(col) < F.lit(hi))
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return df.withColumn(name, expr if expr is not None else F.lit(None).cast("string"))


def write_partitioned(df: DataFrame, path: str, name: str = "partition",
                      rejects: str | None = None) -> None:
    """Writes routed rows under one folder per partition and unrouted rows to
    ``rejects``. The output path is new, so nothing is left behind in a
    partition a row has left."""
    df.where(F.col(name).isNotNull()).write.mode("errorifexists").partitionBy(name).parquet(path)
    if rejects:
        df.where(F.col(name).isNull()).drop(name).write.mode("errorifexists").parquet(rejects)
