"""Mixing of text sources to target weights."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window, functions as F

from tessera.llm.texts import saved
from tessera.operators.relational import with_position

WORD = r"[^\x20\x09-\x0D]+"
SLICES = 4096


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, most: float) -> DataFrame:
    """Words to take from each source: (source_key, source_size, target).

    ``sizes`` has source_key and source_size. Sources in code point order, a
    missing name last, weigh ``weights`` in turn and share ``share`` times all
    words. A source gives at most ``most`` times its size; what it can't give
    goes to the others by weight until none is above its limit. Each round
    needs one aggregate over the sources, and the only state is the number of
    words per unit of weight.
    """
    ranked = with_position(sizes.withColumn("_last", F.col("source_key") == ""), ["_last", "source_key"])
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]),
                          (F.col("position") % len(weights) + 1).cast("int"))
    ranked = saved(ranked.select("source_key", "source_size", weight.alias("weight"),
                                 (F.col("source_size") * float(most)).alias("limit")), "sources")
    budget = ranked.agg(F.sum("source_size")).first()[0]
    level, before = 0.0, None
    while budget and level != before:
        before = level
        full = F.col("limit") <= F.lit(level) * F.col("weight")
        used, free = ranked.agg(F.coalesce(F.sum(F.when(full, F.col("limit"))), F.lit(0.0)),
                                F.sum(F.when(~full, F.col("weight")))).first()
        level = (share * budget - used) / free if free else level
    return ranked.select("source_key", "source_size",
                         F.least("limit", F.lit(level) * F.col("weight")).alias("target"))


def plan_mix(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), share: float = 1.5, most: float = 2.0,
             seed: int = 11) -> DataFrame:
    """Adds ``mix`` to each row of ``docs`` (doc_id, text, source): how much of it a mix takes.

    ``mix`` has size (words of the text), source_size, target (words that the
    source should give) and taken (words taken of this row, repeats counted).
    Each row is taken as often as the target holds the whole source. The rest
    goes to the source's rows in an order drawn by ``seed``: one more time
    each until the target is reached, and of the last row only the words still
    missing. So a source gives its target to the word, and no row gives more
    than ``most`` times its size, rounded up.

    The running sum goes over slices of that order, each sorted in a task of
    its own, so a source may hold any share of the rows. A null text has size
    0 and gives nothing; rows without a source form one source. Repeated rows
    are taken in turn, in an order that does not matter as they are equal.
    """
    order = F.xxhash64(F.lit(seed), F.col("doc_id"))
    rows = (docs.withColumn("_size", F.coalesce(F.regexp_count(F.col("text"), F.lit(WORD)), F.lit(0)).cast("long"))
            .withColumn("_source", F.when(F.col("source").isNull(), "").otherwise(F.concat(F.lit("="), "source")))
            .withColumn("_order", order)
            .withColumn("_slice", F.shiftright("_order", 64 - SLICES.bit_length() + 1)))
    slices = saved(rows.groupBy("_source", "_slice").agg(F.sum("_size").alias("slice_size")), "slices")
    targets = source_targets(slices.groupBy(F.col("_source").alias("source_key"))
                             .agg(F.sum("slice_size").alias("source_size")), weights, share, most)
    earlier = Window.partitionBy("_source").orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    slices = (slices.withColumn("_before", F.coalesce(F.sum("slice_size").over(earlier), F.lit(0)))
              .join(targets, F.col("_source") == F.col("source_key")))
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    slices = slices.select("_source", "_slice", "_before", F.struct("source_size", "target").alias("_goal"),
                           whole.alias("_whole"),
                           (F.round("target").cast("long") - whole * F.col("source_size")).alias("_rest"))
    above = (Window.partitionBy("_source", "_slice").orderBy("_order", "doc_id", "_size")
             .rowsBetween(Window.unboundedPreceding, -1))
    missing = F.col("_rest") - F.col("_before") - F.coalesce(F.sum("_size").over(above), F.lit(0))
    taken = F.col("_whole") * F.col("_size") + F.least("_size", F.greatest(F.lit(0), missing))
    return (rows.join(slices, ["_source", "_slice"]).withColumn("_taken", taken)
            .withColumn("mix", F.struct(F.col("_size").alias("size"), F.col("_goal.source_size"),
                                        F.col("_goal.target"), F.col("_taken").cast("long").alias("taken")))
            .select(*[F.col(f"`{c}`") for c in docs.columns if c != "mix"], "mix"))


def mix_documents(docs: DataFrame, **settings) -> DataFrame:
    """The mixed corpus: rows of ``docs`` as often as ``plan_mix`` takes them.

    A row taken in part keeps its first words and the white space before them.
    """
    size, taken = F.col("mix.size"), F.col("mix.taken")
    copy = F.explode(F.sequence(F.lit(1), F.ceil(taken / size).cast("int")))
    words = (taken - (F.col("_copy") - 1) * size).cast("int")
    start = F.array_join(F.slice(F.regexp_extract_all("text", F.lit(r"[\x20\x09-\x0D]*" + WORD), F.lit(0)),
                                 F.lit(1), words), "")
    rows = plan_mix(docs, **settings).filter("mix.taken > 0").withColumn("_copy", copy)
    return rows.withColumn("text", F.when(words >= size, F.col("text")).otherwise(start)).select(*docs.columns)
