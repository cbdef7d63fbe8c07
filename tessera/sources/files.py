"""Readers and writers.

Tables are read with their declared schema so the scan only decodes the
columns a job uses (column pruning) and filters reach the Parquet reader.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.sources.schemas import SCHEMAS


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One named table of a data folder, read with its declared schema."""
    path = f"{data_dir.rstrip('/')}/{name}.parquet"
    schema = SCHEMAS.get(name)
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(path)


def read_json_records(spark: SparkSession, path: str, schema: T.StructType | None = None,
                      multi_line: bool = False) -> DataFrame:
    """JSON records; one document per file when ``multi_line``, else JSON Lines.

    JSON Lines splits across tasks; a multi-line document is read whole by
    one task, so prefer JSON Lines for large inputs.
    """
    reader = spark.read.option("multiLine", multi_line)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(path)


def read_term_list(spark: SparkSession, path: str) -> DataFrame:
    """A text file with one term per line, kept untrimmed, as column ``term``."""
    return spark.read.text(path).withColumnRenamed("value", "term")


def read_delimited(spark: SparkSession, path: str, sep: str = ",",
                   schema: T.StructType | None = None, multi_line: bool = False) -> DataFrame:
    """CSV with a header row. ``multi_line`` only for quoted free text with
    line breaks, since it stops a file from being split across tasks."""
    reader = (spark.read.option("header", True).option("sep", sep)
              .option("escape", '"').option("multiLine", multi_line))
    if schema is not None:
        reader = reader.schema(schema)
    return reader.csv(path)


def table_from_rows(spark: SparkSession, schema: T.StructType, rows: list) -> DataFrame:
    """A typed table from literal rows (possibly none)."""
    return spark.createDataFrame(rows, schema=schema)


def bracketed_line(df: DataFrame) -> Column:
    """``[v1,v2,...]``: values unescaped, NULL written as ``null``."""
    parts = [F.coalesce(F.col(c).cast("string"), F.lit("null")) for c in df.columns]
    return F.concat(F.lit("["), F.concat_ws(",", *parts), F.lit("]"))


def write_bracketed_text(df: DataFrame, path: str) -> None:
    """One bracketed line per row into a new folder; fails if it exists.

    Row order is kept within and across the part files, so a sorted
    DataFrame gives a sorted report.
    """
    df.select(bracketed_line(df).alias("value")).write.mode("errorifexists").text(path)


def write_predictions(df: DataFrame, path: str) -> None:
    """A CSV file with a header into a new folder, rows in the given order."""
    df.write.mode("errorifexists").option("header", True).csv(path)
