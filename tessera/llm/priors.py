"""Smoothed rates of nested groups."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, functions as F


def with_group_rates(rows: DataFrame, value: str, levels: Sequence[str], strength: float, name: str) -> DataFrame:
    """Adds the mean vector of ``value`` around each row, smoothed along ``levels``.

    ``value`` is an array column of fixed length. ``levels`` are columns from
    the widest group to the narrowest; each group's mean counts as many rows
    as it has, its parent's mean ``strength`` rows more, and the parent of the
    first level is the mean of all rows. A null group is a group of its own.
    Sums are taken by aggregates, one row per group; the groups are joined back
    by key, so a group may hold any share of the rows.
    """
    first = rows.select(value).first()
    sums = [F.sum(F.col(value)[i]).alias(f"s{i}") for i in range(len(first[0]) if first else 0)]
    vector = F.array(*[F.col(f"s{i}") for i in range(len(sums))]).cast("array<double>")
    total = rows.agg(F.count("*"), *sums).first()
    above = F.array(*[F.lit(s / total[0]) for s in total[1:]]).cast("array<double>")
    if not levels:
        return rows.withColumn(name, above)
    groups = [f"_{level}" for level in levels]
    rows = rows.withColumns({g: F.coalesce(F.concat(F.lit("="), F.col(level).cast("string")), F.lit(""))
                             for g, level in zip(groups, levels)})
    rates = None
    for depth in range(1, len(groups) + 1):
        own = rows.groupBy(*groups[:depth]).agg(F.count("*").alias("n"), *sums).withColumn("sums", vector)
        own = own.withColumn("above", above) if rates is None else own.join(
            rates.withColumnRenamed(name, "above"), groups[:depth - 1])
        rates = own.select(*groups[:depth], F.zip_with("sums", "above", lambda s, a: (s + a * strength)
                                                       / (F.col("n") + strength)).alias(name))
    return rows.join(rates, groups).drop(*groups)
