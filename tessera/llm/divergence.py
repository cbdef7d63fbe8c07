"""How far the sources of each language differ in their words."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window, functions as F

from tessera.llm.texts import blocks, map_batches, saved
from tessera.session import ship_package

LEAST_DOCUMENTS = 10
SCALE = 1_000_000_000
TOP_TERMS = 10
CELLS = 1 << 20

_LETTER = np.zeros(256, dtype=bool)
_LETTER[[*range(ord("A"), ord("Z") + 1), *range(ord("a"), ord("z") + 1), *range(0x80, 0x100)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A"):ord("Z") + 1] += 32
_COUNTS = "lang string, source string, term string, count long, documents long"


def document_vectors(data: np.ndarray, offsets: np.ndarray) -> tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]:
    """Sparse term counts of every row: the terms, then row, term number and count of each entry.

    Terms are runs of letters, A-Z as a-z; every character beyond ASCII is a letter.
    """
    letter = _LETTER[data]
    first = letter.copy()
    first[1:] &= ~letter[:-1]
    edges = offsets[:-1][offsets[:-1] < len(data)]
    first[edges] = letter[edges]
    starts = np.flatnonzero(first)
    cuts = np.append(np.flatnonzero(first[letter]), np.count_nonzero(letter)).astype(np.int64)
    terms = pa.LargeStringArray.from_buffers(len(starts), pa.py_buffer(cuts), pa.py_buffer(_LOWER[data[letter]]))
    terms = terms.dictionary_encode()
    size = max(len(terms.dictionary), 1)
    rows = np.searchsorted(offsets, starts, side="right") - 1
    entries, counts = np.unique(rows * size + terms.indices.to_numpy(), return_counts=True)
    return terms.dictionary, entries // size, entries % size, counts


def _group_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sums of the document vectors of each language and source in a block of texts."""
    for batch in batches:
        for part, data, offsets in blocks(batch, "text", 1 << 23):
            terms, rows, term, counts = document_vectors(data, offsets)
            langs, sources = part.column("lang").dictionary_encode(), part.column("source").dictionary_encode()
            groups = langs.indices.to_numpy().astype(np.int64) * len(sources.dictionary) + sources.indices.to_numpy()
            cells, where = np.unique(groups[rows] * len(terms) + term, return_inverse=True)
            sums = np.zeros(len(cells), np.int64)
            np.add.at(sums, where, counts)
            group, term = cells // max(len(terms), 1), cells % max(len(terms), 1)
            yield pa.record_batch({
                "lang": langs.dictionary.take(pa.array(group // len(sources.dictionary))),
                "source": sources.dictionary.take(pa.array(group % len(sources.dictionary))),
                "term": terms.take(pa.array(term)).cast(pa.string()), "count": sums,
                "documents": np.bincount(where, minlength=len(cells))})


def _gap(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) ** 2 // (p + q)


def _pair_sums(table: pa.Table) -> pa.Table:
    """Summed differences of all sources over some terms of one language.

    Rows without a term give a source's share for terms it lacks. Only terms
    that one of two sources has are evaluated; the others add a constant each.
    """
    table = table.combine_chunks()
    lacking = table.filter(table["term"].is_null())
    table = table.filter(table["term"].is_valid()).sort_by("source")
    names, missing = lacking["source"].combine_chunks(), lacking["share"].to_numpy()
    terms = table["term"].combine_chunks().dictionary_encode()
    source = pc.index_in(table["source"], names).to_numpy()
    term, share = terms.indices.to_numpy(), table["share"].to_numpy()
    full = np.repeat(missing[:, None], len(terms.dictionary), axis=1)
    full[source, term] = share
    sums = np.zeros((len(names), len(names)), dtype=np.int64)
    for i, own in enumerate(missing):
        mine = term[source == i]
        sums[i] = (_gap(full[i, mine], full[:, mine]) - _gap(own, full[:, mine])).sum(axis=1)
        np.add.at(sums[i], source, _gap(own, share) - _gap(own, missing[source]))
        sums[i] += len(terms.dictionary) * _gap(own, missing)
    one, other = np.nonzero(~np.eye(len(names), dtype=bool))
    return pa.table({"lang": pa.repeat(lacking["lang"][0], len(one)), "source": names.take(pa.array(one)),
                     "item": names.take(pa.array(other)), "value": sums[one, other]})


def source_divergence(docs: DataFrame, least_documents: int = LEAST_DOCUMENTS) -> DataFrame:
    """Compares the word use of all sources within each language.

    ``docs`` has text, lang and source; other columns are ignored and nulls
    count as empty strings. A language's vocabulary is every term in at least
    ``least_documents`` of its documents, whatever its size. A source's share
    of a term, in units of 1 / ``SCALE``, is its smoothed part of the source's
    words; two shares p and q differ by (p - q)^2 / (p + q), rounded down.

    Returns lang, source, part, item, value and rank. Part ``pair`` has the
    difference from each other source (item), summed over the vocabulary. Part
    ``term`` has the ``TOP_TERMS`` terms that the source uses more than its
    language by the largest difference. Ranks go by falling value, then item.
    An empty table has no result; a language without vocabulary has pairs of
    difference 0.

    Documents become sparse count vectors, summed per source within each block
    of texts before they are shuffled. The vocabulary stays a table, so it may
    outgrow the driver. Pairs are evaluated in slices of the vocabulary of
    about ``CELLS`` shares each.
    """
    rows = docs.select(*(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("text", "lang", "source")))
    counts = saved(map_batches(rows, _group_sums, _COUNTS).groupBy("lang", "source", "term")
                   .agg(F.sum("count").alias("count"), F.sum("documents").alias("documents")), "term-counts")
    vocabulary = saved(counts.groupBy("lang", "term").agg(F.sum("count").alias("total"), F.sum("documents").alias("n"))
                       .filter(F.col("n") >= least_documents).select("lang", "term", "total"), "vocabulary")
    counts = saved(counts.join(vocabulary, ["lang", "term"]).drop("documents"), "kept-counts")
    share = f"1 + ({SCALE}BD * ({{}} + 2)) div ({{}} + 2 * terms)"

    groups = rows.select("lang", "source").distinct()
    langs = (groups.groupBy("lang").agg(F.count("*").alias("sources"))
             .join(vocabulary.groupBy("lang").agg(F.count("*").alias("terms"), F.sum("total").alias("lang_words")), "lang",
                   "left").fillna(0))
    groups = saved(groups.join(counts.groupBy("lang", "source").agg(F.sum("count").alias("words")), ["lang", "source"],
                               "left").fillna(0).join(langs, "lang")
                   .withColumn("slices", F.expr(f"greatest(1, ceil(terms * sources / {CELLS}))")), "groups")
    shares = (counts.join(groups, ["lang", "source"])
              .withColumn("share", F.expr(share.format("count", "words")))
              .withColumn("common", F.expr(share.format("total", "lang_words"))))

    lacking = groups.select("lang", "source", F.explode(F.sequence(F.lit(0).cast("long"), F.col("slices") - 1)).alias("slice"),
                            F.lit(None).cast("string").alias("term"),
                            F.expr(f"if(terms = 0, 1, {share.format('0', 'words')})").alias("share"))
    cells = shares.select("lang", "source", F.pmod(F.xxhash64("term"), "slices").alias("slice"), "term", "share")
    ship_package(docs.sparkSession)
    pairs = (cells.union(lacking).groupBy("lang", "slice")
             .applyInArrow(_pair_sums, "lang string, source string, item string, value long")
             .groupBy("lang", "source", "item").agg(F.sum("value").alias("value")))
    gap = F.expr("(share - common) * (share - common) div (share + common)")
    terms = shares.filter("share > common").select("lang", "source", F.col("term").alias("item"), gap.alias("value"))
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")

    def ranked(part: DataFrame, name: str) -> DataFrame:
        return part.select("lang", "source", F.lit(name).alias("part"), "item", "value", F.row_number().over(order).alias("rank"))

    return ranked(pairs, "pair").union(ranked(terms, "term").filter(F.col("rank") <= TOP_TERMS))
