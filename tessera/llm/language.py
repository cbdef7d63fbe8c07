"""Language identification from text, declarations and the site's record."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from tessera.llm.priors import with_group_rates
from tessera.llm.texts import blocks, map_batches, saved

BUCKETS = 1 << 14
TEXT_WEIGHT = 0.25

_LETTERS = np.full(256, 32, dtype=np.uint32)
_LETTERS[ord("a"):ord("z") + 1] = _LETTERS[ord("A"):ord("Z") + 1] = np.arange(ord("a"), ord("z") + 1)
_LETTERS[128:] = np.arange(128, 256)


def _grams(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash bucket of every three-byte run of letters and gaps, and its row.

    Marks, digits and white space are one kind of gap; runs of gaps only and
    runs over the end of a row are left out.
    """
    letters = _LETTERS[data]
    if len(letters) < 3:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    code = (letters[:-2] << 16) | (letters[1:-1] << 8) | letters[2:]
    row = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    use = (row[2:] == row[:-2]) & (code != 0x202020)
    return ((code[use] * np.uint32(2654435761)) >> np.uint32(18)).astype(np.int64), row[:-2][use]


def _gram_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    totals: dict[str, np.ndarray] = {}
    for batch in batches:
        for rows, data, offsets in blocks(batch, "text"):
            bucket, row = _grams(data, offsets)
            declared = rows.column("declared").dictionary_encode()
            codes = declared.indices.to_numpy(zero_copy_only=False)[row]
            for i, name in enumerate(declared.dictionary.to_pylist()):
                if name is not None:
                    found = np.bincount(bucket[codes == i], minlength=BUCKETS)
                    totals[name] = totals.get(name, 0) + found
    for name, counts in totals.items():
        at = np.flatnonzero(counts)
        yield pa.record_batch({"language": pa.array([name] * len(at), pa.string()), "bucket": pa.array(at, pa.int32()),
                               "n": pa.array(counts[at], pa.int64())})


def _scores(table: np.ndarray):
    """Mean log likelihood ratio of each language against evenly spread letters, times a weight."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, offsets in blocks(batch, "text"):
                bucket, row = _grams(data, offsets)
                size = np.bincount(row, minlength=len(rows))
                sums = [np.bincount(row, weights=table[k][bucket], minlength=len(rows)) for k in range(len(table))]
                flat = (TEXT_WEIGHT * np.array(sums)).T.reshape(-1)
                yield pa.record_batch([*(c for n, c in zip(rows.schema.names, rows.columns) if n != "text"),
                                       pa.array(size, pa.int64()),
                                       pa.ListArray.from_arrays(np.arange(0, len(flat) + 1, len(table), dtype=np.int32)
                                                                if len(table) else np.zeros(len(rows) + 1, np.int32),
                                                                pa.array(flat, pa.float64()))],
                                      [*(n for n in rows.schema.names if n != "text"), "grams", "evidence"])
    return run


def _softmax(logs: Column) -> Column:
    shifted = F.transform(logs, lambda x: F.exp(x - F.array_max(logs)))
    total = F.aggregate(shifted, F.lit(0.0), lambda a, x: a + x)
    return F.transform(shifted, lambda x: x / total)


def identify_languages(docs: DataFrame, declared: str = "lang", host: str = "source", suffix: str | None = None,
                       least_share: float = 0.001, trust: float = 0.9, strength: float = 20.0,
                       least_documents: int = 20) -> DataFrame:
    """The most probable language of each document and whether to keep it.

    ``docs`` has doc_id, text and the columns named by ``declared`` (language
    in the markup, such as ``en-GB``), ``host`` and, if any, ``suffix`` (of the
    address). Languages are those that ``least_documents`` rows declare, or
    at least ``least_share`` of the rows if that is fewer. Letter statistics
    are counted over all rows with such a declaration. A text in none of these
    languages that declares a rarer one is taken at its word, with probability
    ``trust``, as there are no letter counts to judge it by.

    Four kinds of evidence are multiplied: the likelihood of the text, the
    declaration (right with probability ``trust``), and the share of each
    language on the host, smoothed by ``strength`` documents towards its
    suffix, itself smoothed towards all documents.

    Returns doc_id, language, probability and kept. A document is not kept if
    it has no letters, or if its letters are likelier under even spread than
    in the language found and no rarer one is declared. A null declaration, host or suffix is no evidence
    or a group of its own. Without any declaration no language is known:
    language is null and nothing is kept. Repeated rows are judged alike.
    """
    code = F.nullif(F.lower(F.split(F.trim(F.col(declared).cast("string")), "[-_]")[0]), F.lit(""))
    rows = docs.select("doc_id", F.col("text").cast("string").alias("text"), code.alias("declared"),
                       F.col(host).cast("string").alias("host"),
                       (F.col(suffix) if suffix else F.lit(None)).cast("string").alias("suffix"))
    shares = rows.filter("declared is not null").groupBy("declared").count()
    total = shares.agg(F.sum("count")).first()[0] or 0
    languages = sorted(r[0] for r in shares.filter(F.col("count") >= min(least_documents, least_share * total)).collect())
    table = np.ones((len(languages), BUCKETS))
    counted = map_batches(rows.filter(F.col("declared").isin(languages)).select("text", "declared"), _gram_counts,
                          "language string, bucket int, n long").groupBy("language", "bucket").agg(F.sum("n"))
    for language, bucket, n in counted.collect() if languages else []:
        table[languages.index(language), bucket] += n
    table = np.log(table / table.sum(axis=1, keepdims=True) * BUCKETS)
    scored = saved(map_batches(rows, _scores(table), "doc_id long, declared string, host string, suffix string, "
                                                     "grams long, evidence array<double>"), "languages")
    if not languages:
        return scored.select("doc_id", F.lit(None).cast("string").alias("language"),
                             F.lit(0.0).alias("probability"), F.lit(False).alias("kept"))
    names = F.array(*[F.lit(x) for x in languages])
    wrong = (1 - trust) / max(len(languages) - 1, 1)
    said = F.transform(names, lambda x: F.when(F.col("declared").isNull() | ~F.array_contains(names, F.col("declared")),
                                               0.0).otherwise(F.log(F.when(x == F.col("declared"), trust)
                                                                    .otherwise(max(wrong, 1e-6)))))
    scored = scored.withColumn("fused", F.zip_with("evidence", said, lambda a, b: a + b))
    scored = scored.withColumn("share", _softmax(F.col("fused")))
    scored = with_group_rates(scored, "share", ["suffix", "host"], strength, "prior")
    posterior = _softmax(F.zip_with("fused", "prior", lambda a, p: a + F.log(p + 1e-9)))
    best = F.array_position("posterior", F.array_max("posterior")).cast("int")
    fits = F.element_at("evidence", F.col("best")) > 0
    rare = F.col("declared").isNotNull() & ~F.array_contains(names, F.col("declared")) & (F.col("grams") > 0) & ~fits
    return (scored.withColumn("posterior", posterior).withColumn("best", best).withColumn("rare", rare)
            .select("doc_id", F.when(F.col("rare"), F.col("declared")).otherwise(F.element_at(names, F.col("best")))
                    .alias("language"),
                    F.when(F.col("rare"), trust).otherwise(F.array_max("posterior")).alias("probability"),
                    ((F.col("grams") > 0) & (fits | F.col("rare"))).alias("kept")))
