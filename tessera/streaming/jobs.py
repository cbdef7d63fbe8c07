"""Streaming versions of the event, enrolment, fare, dependency and
coreset jobs.

Aggregating jobs use Spark's state store (``complete`` output mode): the
per-key state lives with the shuffle partitions of its keys, so it spreads
over the cluster, and every aggregate used here is order-independent
(``count``, ``max_by`` on load or capture order), which makes the final
table equal to the batch job whatever the grouping into micro-batches.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import events as ev
from tessera.operators import integrity as ig
from tessera.operators import offers as of
from tessera.functions import leading_year
from tessera.session import scratch_path
from tessera.sources import read_table
from tessera.sources.schemas import SCHEMAS

TAKES_KEY = ["ID", "course_id", "sec_id", "semester", "year"]


def source_path(spark: SparkSession, path: str) -> str:
    """A folder is streamed as it is; a single file through a glob that
    matches exactly that file."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.getFileStatus(hpath).isDirectory():
        return path
    return f"{path[:-1]}[{path[-1]}]"


def read_stream(spark: SparkSession, path: str, table: str,
                files_per_batch: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(SCHEMAS[table])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source_path(spark, path))


def publish(spark: SparkSession, out: str, finish: Callable[[DataFrame], DataFrame] | None = None):
    """A ``foreachBatch`` sink writing each batch's table to
    ``out/batches/<batch id>`` (overwritten when a batch is retried)."""
    def sink(batch: DataFrame, batch_id: int) -> None:
        table = finish(batch) if finish else batch
        table.write.mode("overwrite").parquet(f"{out}/batches/{batch_id:020d}")
    return sink


def latest(spark: SparkSession, out: str, schema: str | None = None) -> DataFrame:
    """The newest published batch table."""
    jvm = spark.sparkContext._jvm
    base = jvm.org.apache.hadoop.fs.Path(f"{out}/batches")
    fs = base.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    done = []
    if fs.exists(base):
        for st in fs.listStatus(base):
            name = st.getPath().getName()
            if st.isDirectory() and fs.exists(jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS")):
                done.append(name)
    if not done:
        if schema is None:
            raise ValueError(f"nothing published under {out}")
        return spark.createDataFrame([], schema)
    return spark.read.parquet(f"{out}/batches/{max(done)}")


def run_aggregate(spark: SparkSession, agg: DataFrame, out: str,
                  finish: Callable[[DataFrame], DataFrame] | None = None,
                  mode: str = "complete") -> None:
    """Runs a streaming aggregate over everything available, then stops."""
    q = (agg.writeStream.outputMode(mode)
         .option("checkpointLocation", f"{out}/checkpoint")
         .foreachBatch(publish(spark, out, finish))
         .trigger(availableNow=True).start())
    q.awaitTermination()


def _out(spark, out, name):
    return out or scratch_path(spark, name)


# ---------------------------------------------------------------- events

def year_counts_stream(events: DataFrame) -> DataFrame:
    years = ev.year_granular(events).select(leading_year("date").alias("date"))
    return years.where(F.col("date").isNotNull()).groupBy("date").count()


def stream_year_counts(spark: SparkSession, data_dir: str, out: str | None = None,
                       source: str | None = None, files_per_batch: int | None = None) -> DataFrame:
    """Per-year counts of year-granular events, kept current as event files
    arrive; returns the table published after the last batch."""
    out = _out(spark, out, "stream_year_counts")
    events = read_stream(spark, source or f"{data_dir}/history_events.parquet",
                         "history_events", files_per_batch)
    run_aggregate(spark, year_counts_stream(events), out)
    return latest(spark, out, "date int, count bigint")


def stream_entity_counts(spark: SparkSession, data_dir: str, out: str | None = None,
                         source: str | None = None, files_per_batch: int | None = None,
                         few: int = ev.FEW_TERMS,
                         broadcast_characters: int = ev.BROADCAST_CHARACTERS) -> DataFrame:
    """Entity mention counts per category pair, kept current as event files
    arrive; the term list is static and of any length."""
    out = _out(spark, out, "stream_entity_counts")
    events = read_stream(spark, source or f"{data_dir}/history_events.parquet",
                         "history_events", files_per_batch)
    hits = ev.mentions(ev.countable_events(events), read_table(spark, data_dir, "entity_terms"),
                       ["category1", "category2"], few, broadcast_characters)
    agg = hits.groupBy("entity", "category1", "category2").count()
    run_aggregate(spark, agg, out)
    return latest(spark, out, "entity string, category1 string, category2 string, count bigint")


# ------------------------------------------------------------- enrolments

def stream_takes_upsert(spark: SparkSession, data_dir: str, out: str | None = None,
                        source: str | None = None,
                        files_per_batch: int | None = None) -> DataFrame:
    """The merged enrolment table kept current as rows stream in: per complete
    key the row with the highest load_id; rows with a NULL key part kept."""
    out = _out(spark, out, "stream_takes_upsert")
    takes = read_stream(spark, source or f"{data_dir}/takes.parquet", "takes", files_per_batch)
    cols = takes.columns
    complete = F.lit(True)
    for k in TAKES_KEY:
        complete = complete & F.col(k).isNotNull()
    # a row with a NULL key part is its own group
    alone = F.when(~complete, F.col("load_id"))
    agg = takes.groupBy(*TAKES_KEY, alone.alias("_alone")).agg(
        F.max_by(F.struct(*cols), "load_id").alias("_row"))
    run_aggregate(spark, agg, out, finish=lambda b: b.select("_row.*"))
    return latest(spark, out, ", ".join(f"{f.name} {f.dataType.simpleString()}"
                                        for f in SCHEMAS["takes"].fields))


# ------------------------------------------------------------------ fares

def stream_cheapest_fares(spark: SparkSession, data_dir: str, out: str | None = None,
                          source: str | None = None,
                          files_per_batch: int | None = None) -> DataFrame:
    """Cheapest offer per search kept current as pages arrive in any order.

    Per search and vendor the state keeps the page with the latest capture
    (then highest page id), so a late page never replaces a later capture.
    """
    out = _out(spark, out, "stream_cheapest_fares")
    pages = read_stream(spark, source or f"{data_dir}/fare_pages.parquet", "fare_pages",
                        files_per_batch)
    wide = of.latest_offers(of.parse_page(pages))
    run_aggregate(spark, wide, out, finish=of.cheapest)
    return latest(spark, out, "search_id bigint, origin string, destination string, "
                              "travel_date date, vendor string, airline string, price bigint, "
                              "url string, all_equal boolean")


# ---------------------------------------------------------- dependencies

def stream_fd_guard(spark: SparkSession, data_dir: str, out: str | None = None,
                    source: str | None = None, files_per_batch: int | None = None,
                    table: str = "section", order: str = "load_id") -> DataFrame:
    """Arriving rows checked against every row accepted so far under the
    registered dependencies of ``table``.

    Each micro-batch is decided as one-at-a-time insertion in ``order``
    after all earlier accepted rows; accepted and rejected rows go to
    ``accepted/batch=<id>`` and ``rejected/batch=<id>``, which a retried
    batch overwrites. ``known/batch=<id>`` holds the accepted combinations of
    the rules' columns that were new in a batch; only these are read again, so
    repeated rows don't slow later batches down.
    """
    out = _out(spark, out, "stream_fd_guard")
    rules = [(a, b) for t, a, b in ig.rules_for(read_table(spark, data_dir, "func_dep"))
             if t == table]
    rows = read_stream(spark, source or f"{data_dir}/{table}.parquet", table, files_per_batch)
    cols = rows.columns
    values = ig.rule_columns(rules)

    def decide(batch: DataFrame, batch_id: int) -> None:
        prior = None
        jvm = spark.sparkContext._jvm
        base = jvm.org.apache.hadoop.fs.Path(f"{out}/known")
        fs = base.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        if fs.exists(base):
            prior = spark.read.parquet(f"{out}/known").where(F.col("batch") < batch_id).select(*values)
        decided = ig.fd_replay(batch, rules, order, accepted=prior)
        decided.where("accepted").select(*cols).write.mode("overwrite").parquet(
            f"{out}/accepted/batch={batch_id}")
        if rules:
            new = spark.read.parquet(f"{out}/accepted/batch={batch_id}").select(*values)
            new = new.distinct() if prior is None else new.subtract(prior)
            new.write.mode("overwrite").parquet(f"{out}/known/batch={batch_id}")
        decided.where(~F.col("accepted")).select(*cols, "broken_rule").write.mode(
            "overwrite").parquet(f"{out}/rejected/batch={batch_id}")

    q = (rows.writeStream.option("checkpointLocation", f"{out}/checkpoint")
         .foreachBatch(decide).trigger(availableNow=True).start())
    q.awaitTermination()
    return guard_result(spark, out)


def guard_result(spark: SparkSession, out: str) -> DataFrame:
    """``(load_id, accepted)`` for every decided row so far."""
    parts = []
    for name, flag in (("accepted", True), ("rejected", False)):
        try:
            parts.append(spark.read.parquet(f"{out}/{name}")
                         .select("load_id", F.lit(flag).alias("accepted")))
        except Exception as exc:
            if "PATH_NOT_FOUND" not in str(exc) and "does not exist" not in str(exc):
                raise
    if not parts:
        return spark.createDataFrame([], "load_id bigint, accepted boolean")
    return parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])


# --------------------------------------------------------------- coreset

# Cell widths of the fixed streaming grid: years of age, balance, seconds.
GRID_WIDTHS = (1.0, 500.0, 10.0)


def stream_coreset(spark: SparkSession, data_dir: str, out: str | None = None,
                   source: str | None = None, files_per_batch: int | None = None,
                   size: int = 100, widths=GRID_WIDTHS) -> DataFrame:
    """A weighted summary of arriving married and single contacts.

    The stream keeps count, feature sums and squared norms per (colour,
    fixed grid cell); these add up in any order. The published summary is
    that table coarsened, per colour, to at most ``size`` cells by merging
    cells in blocks of 2, 4, 8, ... along each axis.
    """
    out = _out(spark, out, "stream_coreset")
    c = read_stream(spark, source or f"{data_dir}/bank_contacts.parquet", "bank_contacts",
                    files_per_batch)
    pts = (c.where(F.col("age").isNotNull() & F.col("marital").isin("married", "single"))
           .select(F.when(F.col("marital") == "married", 1).otherwise(0).alias("colour"),
                   F.array(*[F.col(x).cast("double") for x in ("age", "balance", "duration")])
                   .alias("features")))
    cell = F.array(*[F.floor(F.col("features")[i] / w).cast("long") for i, w in enumerate(widths)])
    dim = len(widths)
    agg = pts.groupBy("colour", cell.alias("cell")).agg(
        F.count(F.lit(1)).alias("weight"),
        F.sum(F.aggregate("features", F.lit(0.0), lambda a, x: a + x * x)).alias("sq_norm"),
        *[F.sum(F.col("features")[i]).alias(f"s{i}") for i in range(dim)])
    run_aggregate(spark, agg, out)
    fine = latest(spark, out, "colour int, cell array<bigint>, weight bigint, sq_norm double, "
                  + ", ".join(f"s{i} double" for i in range(dim)))
    return coarsen(fine, size, dim)


def coarsen(fine: DataFrame, size: int, dim: int, max_shift: int = 62) -> DataFrame:
    """Merges grid cells per colour until at most ``size`` remain.

    Cells are counted from the lowest one, so that halving their numbers
    brings all of them together in the end.
    """
    low = fine.agg(*[F.min(F.col("cell")[d]) for d in range(dim)]).first()
    fine = fine.withColumn("cell", F.array(*[F.col("cell")[d] - F.lit(low[d] or 0) for d in range(dim)]))
    colours = [r.colour for r in fine.select("colour").distinct().collect()]
    lo = {c: 0 for c in colours}
    hi = {c: max_shift * dim for c in colours}

    def coarse_cell(level_of):
        out = None
        for c, lvl in level_of.items():
            shifted = F.array(*[F.shiftright(F.col("cell")[d], lvl // dim + (1 if d < lvl % dim else 0))
                                for d in range(dim)])
            out = F.when(F.col("colour") == c, shifted) if out is None else \
                out.when(F.col("colour") == c, shifted)
        return out
    while any(lo[c] < hi[c] for c in colours):
        probe = {c: (lo[c] + hi[c]) // 2 for c in colours}
        counts = {r.colour: r["count"] for r in
                  fine.select("colour", coarse_cell(probe).alias("_c")).distinct()
                  .groupBy("colour").count().collect()}
        for c in colours:
            if lo[c] >= hi[c]:
                continue
            if counts.get(c, 0) <= size:
                hi[c] = probe[c]
            else:
                lo[c] = probe[c] + 1
    if not colours:
        return fine.sparkSession.createDataFrame(
            [], "colour int, rep_id bigint, weight bigint, features array<double>, sq_norm double")
    merged = fine.withColumn("_c", coarse_cell(lo)).groupBy("colour", "_c").agg(
        F.sum("weight").alias("weight"), F.sum("sq_norm").alias("sq_norm"),
        *[F.sum(f"s{i}").alias(f"s{i}") for i in range(dim)])
    return merged.select("colour", F.xxhash64("colour", "_c").alias("rep_id"), "weight",
                         F.array(*[F.col(f"s{i}") / F.col("weight") for i in range(dim)])
                         .alias("features"), "sq_norm")
