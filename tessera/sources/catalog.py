"""Catalog tables for validated loads: create parents first, empty or drop
children first."""

from __future__ import annotations

from pyspark.sql import SparkSession


def manage_tables(spark: SparkSession, database: str, tables: dict[str, list[tuple[str, str]]],
                  action: str, location: str | None = None) -> None:
    """Creates, empties or drops Parquet tables in Spark's catalog.

    ``tables`` maps a table name to its (column, type) list, ordered parents
    before children. ``create`` goes parents first; ``truncate`` and ``drop``
    go children first so no child outlives its parent.
    """
    names = list(tables)
    if action == "create":
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
        for n in names:
            cols = ", ".join(f"`{c}` {t}" for c, t in tables[n])
            loc = f" LOCATION '{location}/{n}'" if location else ""
            spark.sql(f"CREATE TABLE IF NOT EXISTS {database}.{n} ({cols}) USING parquet{loc}")
    elif action == "truncate":
        # located tables cannot be truncated; overwrite them with no rows
        for n in reversed(names):
            t = f"{database}.{n}"
            empty = spark.createDataFrame([], spark.table(t).schema)
            empty.write.insertInto(t, overwrite=True)
    elif action == "drop":
        for n in reversed(names):
            spark.sql(f"DROP TABLE IF EXISTS {database}.{n}")
    else:
        raise ValueError(f"unknown action {action!r}")
