"""Relational building blocks shared by the jobs.

Most steps are single DataFrame calls used inline. The helpers here are the
ones that need care at scale: a gap-free row position that never funnels all
rows through one task, per-group slices built on it, and a rank that is
computed from a histogram of counts instead of a window over every key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.session import shuffle_partitions

_BUCKET = "_pos_bucket"
_OFFSET = "_pos_offset"
# Rows beyond which a table is numbered or searched in more than one bucket.
BUCKET_ROWS = 10_000


def _buckets(spark, total: int) -> int:
    return max(1, min(shuffle_partitions(spark), -(-total // BUCKET_ROWS)))


def _cut_points(df: DataFrame, keys: Sequence[str], n_buckets: int, seed: int,
                total: int | None = None) -> list:
    """Up to ``n_buckets - 1`` ascending cut points of ``keys`` from a seeded
    sample of about 40 rows per bucket."""
    total = df.count() if total is None else total
    if total == 0 or n_buckets <= 1:
        return []
    fraction = min(1.0, 40.0 * n_buckets / total)
    sample = df.select(*keys).sample(False, fraction, seed).orderBy(*keys).collect()
    if len(sample) < 2:
        return []
    step = len(sample) / n_buckets
    cuts: list = []
    for i in range(1, n_buckets):
        row = tuple(sample[min(len(sample) - 1, int(i * step))])
        if not cuts or row != cuts[-1]:
            cuts.append(row)
    return cuts


def _bucket_of(df: DataFrame, keys: Sequence[str], cuts: list) -> Column:
    """Bucket number of a row: bucket b holds keys in [cut b-1, cut b).

    A balanced tree of comparisons, so each row makes about log2(buckets)
    comparisons; the cut points are literals, so every use of the column
    assigns the same bucket.
    """
    key = F.struct(*[F.col(k) for k in keys])
    lits = [F.struct(*[F.lit(v).cast(df.schema[k].dataType).alias(k)
                       for k, v in zip(keys, c)]) for c in cuts]

    def build(lo: int, hi: int) -> Column:
        if lo == hi:
            return F.lit(lo)
        mid = (lo + hi + 1) // 2
        return F.when(key < lits[mid - 1], build(lo, mid - 1)).otherwise(build(mid, hi))
    return build(0, len(cuts))


def with_position(df: DataFrame, order: Sequence[str], by: Sequence[str] = (),
                  name: str = "position", start: int = 0,
                  n_buckets: int | None = None, seed: int = 17,
                  group_broadcast_limit: int = 100_000, total: int | None = None) -> DataFrame:
    """Adds a gap-free position in ``order`` (restarting per ``by`` group).

    Rows are cut into range buckets of ``(by, order)`` at cut points taken
    from a seeded sample; each bucket is numbered by ``row_number`` in its
    own task (the window's shuffle is the only full shuffle) and shifted by
    the row count of the buckets before it, a table of one row per bucket
    that is broadcast. Positions inside a group are the global position
    minus the group's first position. ``order`` should be unique within a
    group so that positions are deterministic.
    """
    keys = [*by, *order]
    spark = df.sparkSession
    total = df.count() if total is None else total
    cuts = _cut_points(df, keys, n_buckets or _buckets(spark, total), seed, total)
    bucketed = df.withColumn(_BUCKET, _bucket_of(df, keys, cuts))
    counts = bucketed.groupBy(_BUCKET).count()
    offsets = counts.select(
        _BUCKET,
        (F.sum("count").over(Window.orderBy(_BUCKET)) - F.col("count")).alias(_OFFSET))
    w = Window.partitionBy(_BUCKET).orderBy(*keys)
    numbered = (bucketed.withColumn(name, F.row_number().over(w) - 1)
                .join(F.broadcast(offsets), _BUCKET)
                .withColumn(name, F.col(name) + F.col(_OFFSET))
                .drop(_BUCKET, _OFFSET))
    if by:
        firsts = numbered.groupBy(*by).agg(F.min(name).alias("_group_first"))
        if firsts.count() <= group_broadcast_limit:
            firsts = F.broadcast(firsts)
        numbered = (numbered.join(firsts, list(by))
                    .withColumn(name, F.col(name) - F.col("_group_first"))
                    .drop("_group_first"))
    return numbered.withColumn(name, (F.col(name) + F.lit(start)).cast("long"))


def value_at_position(df: DataFrame, col: str, k: int, n_buckets: int | None = None,
                      seed: int = 17):
    """The value of ``col`` at 0-based position ``k`` in ascending order, or
    None when there are at most ``k`` rows.

    Row counts per sampled range bucket locate the bucket holding position
    ``k`` (one aggregate with one row per bucket); only that bucket, about
    n / buckets rows, is then sorted.
    """
    spark = df.sparkSession
    keyed = df.select(col)
    total = keyed.count()
    bucket = _bucket_of(keyed, [col], _cut_points(keyed, [col], n_buckets or _buckets(spark, total), seed, total))
    bucketed = keyed.withColumn(_BUCKET, bucket)
    counts = sorted((r[_BUCKET], r["count"]) for r in bucketed.groupBy(_BUCKET).count().collect())
    seen = 0
    for b, c in counts:
        if k < seen + c:
            row = (bucketed.where(F.col(_BUCKET) == b).orderBy(col)
                   .offset(k - seen).limit(1).collect())
            return row[0][col]
        seen += c
    return None


def split_at_share(df: DataFrame, col: str, share: str) -> tuple[DataFrame, DataFrame]:
    """(first floor(share * n) rows by unique ``col``, the rest), written as
    two filters on ``col`` so they reach the scan."""
    from fractions import Fraction
    n = df.count()
    k = int(Fraction(share) * n)
    cut = value_at_position(df, col, k)
    if cut is None:
        return df, df.limit(0)
    return df.where(F.col(col) < F.lit(cut)), df.where(F.col(col) >= F.lit(cut))


def slice_per_group(df: DataFrame, by: Sequence[str], order: Sequence[str],
                    offset: int, n: int | None, name: str = "position") -> DataFrame:
    """Rows at 1-based positions ``offset+1 .. offset+n`` of each group."""
    pos = with_position(df, order, by=by, name=name, start=1)
    cond = F.col(name) > offset
    if n is not None:
        cond = cond & (F.col(name) <= offset + n)
    return pos.where(cond)


def rank_by_count(df: DataFrame, count_col: str = "count", name: str = "rank") -> DataFrame:
    """Adds ``1 + number of rows with a strictly larger count`` (ties share).

    Works from the histogram of counts: with N counted rows there are at most
    about sqrt(2N) distinct counts, so the window runs over that small table,
    not over every key.
    """
    hist = df.groupBy(count_col).agg(F.count(F.lit(1)).alias("_keys"))
    ranks = hist.select(
        count_col,
        (F.coalesce(F.sum("_keys").over(
            Window.orderBy(F.col(count_col).desc())
            .rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)) + 1)
        .cast("int").alias(name),
    )
    return df.join(ranks, count_col)


def union_all(dfs: Sequence[DataFrame]) -> DataFrame:
    """Concatenates by column name, keeping duplicates."""
    out = dfs[0]
    for d in dfs[1:]:
        out = out.unionByName(d)
    return out


def first_by(df: DataFrame, key: Sequence[str], order: Column | str,
             last: bool = False) -> DataFrame:
    """One row per complete ``key``: the one with the lowest (or highest)
    ``order``. Rows with a NULL key part are all kept unchanged.

    Written as a ``min_by``/``max_by`` aggregate, so each map task already
    reduces its rows to one per key before the shuffle.
    """
    cols = df.columns
    complete = F.lit(True)
    for k in key:
        complete = complete & F.col(k).isNotNull()
    order_col = F.col(order) if isinstance(order, str) else order
    pick = F.max_by if last else F.min_by
    whole = df.where(complete).groupBy(*key).agg(
        pick(F.struct(*[F.col(c) for c in cols]), order_col).alias("_row"))
    kept = whole.select("_row.*")
    return kept.unionByName(df.where(~complete))


def encode_groups(df: DataFrame, col: str, mapping: dict, name: str = "colour") -> DataFrame:
    """Recodes the listed values of ``col`` (exact match) and drops rows with
    any other value, NULL included."""
    out = None
    for value, code in mapping.items():
        cond = F.col(col) == F.lit(value)
        out = F.when(cond, F.lit(code)) if out is None else out.when(cond, F.lit(code))
    return df.where(F.col(col).isin(*mapping)).withColumn(name, out)


def align_by_position(left: DataFrame, left_order: str, right: DataFrame,
                      right_order: str) -> DataFrame:
    """Pairs row i of ``left`` (in ``left_order``) with row i of ``right``;
    unequal row counts raise."""
    nl, nr = left.count(), right.count()
    if nl != nr:
        raise ValueError(f"cannot align {nl} rows with {nr} rows by position")
    lp = with_position(left, [left_order], name="_pos")
    rp = with_position(right, [right_order], name="_pos")
    return lp.join(rp, "_pos").drop("_pos")


def range_bucket(df: DataFrame, order: Sequence[str], n_buckets: int, seed: int = 17) -> Column:
    """Number of the range bucket that each row of ``df`` falls into by
    ``order``, from 0 upwards; about equally many rows fall into each."""
    return _bucket_of(df, order, _cut_points(df, order, n_buckets, seed))
