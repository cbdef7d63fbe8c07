"""Exact top-k search by inner product over a pivot-distance index."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from tessera.llm.texts import map_batches, saved
from tessera.session import ship_package

PIVOTS = 32
PIVOT_ROWS = 4096
BLOCK_ROWS = 4096
RING = 256
_BLOCK = "block long, pivot int, ids binary, vectors binary, distances binary, near double, far double, norm double"
_AIM = "home long, pivot int, low double, high double, query_ids binary, queries binary, limits binary"


def _distances(vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    squares = (vectors ** 2).sum(axis=1)[:, None] + (pivots ** 2).sum(axis=1) - 2 * vectors @ pivots.T
    return np.sqrt(np.maximum(squares, 0))


def choose_pivots(sample: np.ndarray, count: int = PIVOTS) -> np.ndarray:
    """Vectors of the sample that are far from each other, each the farthest from those before."""
    chosen = sample[:1]
    gap = _distances(sample, chosen)[:, 0]
    while len(chosen) < count and gap.max(initial=0) > 0:
        chosen = np.vstack([chosen, sample[np.argmax(gap)]])
        gap = np.minimum(gap, _distances(sample, chosen[-1:])[:, 0])
    return chosen


def _nearest_pivot(pivots: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                vectors = batch.column("vector").flatten().to_numpy().reshape(batch.num_rows, -1)
                gaps = _distances(vectors.astype(float), pivots)
                nearest = gaps.argmin(axis=1)
                yield pa.record_batch([*batch.columns, pa.array(nearest.astype(np.int32)), pa.array(gaps.min(axis=1))],
                                      [*batch.schema.names, "pivot", "distance"])
    return run


def _block(rows: pd.DataFrame) -> pd.DataFrame:
    """One row for a block, its vectors in order of their distance to the pivot."""
    rows = rows.sort_values(["distance", "vec_id"])
    vectors = np.stack(rows["vector"].to_numpy()).astype(np.int64)
    far = rows["distance"].to_numpy(dtype=float)
    return pd.DataFrame([(rows["block"].iloc[0], rows["pivot"].iloc[0], rows["vec_id"].to_numpy(np.int64).tobytes(),
                          vectors.tobytes(), far.tobytes(), far[0], far[-1],
                          float(np.sqrt((vectors.astype(float) ** 2).sum(axis=1).max())))],
                        columns=[c.split()[0] for c in _BLOCK.split(", ")])


def _aim(pivots: np.ndarray, norm: float):
    """One row per pivot for a block's queries, with the distances to the pivot that can matter.

    Scores of at least a query's limit need vectors of at most ``norm`` within
    a certain reach of the query, so their distances to any pivot differ by no
    more than that.
    """
    def run(rows: pd.DataFrame) -> pd.DataFrame:
        queries = np.stack(rows["vector"].to_numpy()).astype(np.int64)
        limits = rows["limit"].fillna(-np.inf).to_numpy(float)
        reach = np.sqrt(np.maximum((queries.astype(float) ** 2).sum(axis=1) + norm ** 2 - 2 * limits, 0)) + 1e-3
        gaps = _distances(queries.astype(float), pivots)
        return pd.DataFrame({
            "home": rows["block"].iloc[0], "pivot": np.arange(len(pivots), dtype=np.int32),
            "low": (gaps - reach[:, None]).min(axis=0), "high": (gaps + reach[:, None]).max(axis=0),
            "query_ids": rows["vec_id"].to_numpy(np.int64).tobytes(), "queries": queries.tobytes(),
            "limits": limits.tobytes()})
    return run


def _search(pivots: np.ndarray, k: int):
    """Scores the queries of one block against the vectors of another.

    The vectors are taken ring by ring, from the ring at the queries' own
    distance from the pivot outwards. By the triangle inequality a query and a
    vector are at least as far apart as their distances to the pivot differ,
    which bounds their inner product: a query whose bound is below its
    ``k``-th best score so far skips the ring.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found: list[tuple] = []
            for row in batch.to_pylist():
                query_ids = np.frombuffer(row["query_ids"], np.int64)
                queries = np.frombuffer(row["queries"], np.int64).reshape(len(query_ids), -1)
                ids = np.frombuffer(row["ids"], np.int64)
                vectors = np.frombuffer(row["vectors"], np.int64).reshape(len(ids), -1)
                if float(np.abs(queries).max()) * float(np.abs(vectors).max()) * queries.shape[1] < 2 ** 53:
                    queries, vectors = queries.astype(float), vectors.astype(float)  # exact, and faster
                far = np.frombuffer(row["distances"], float)
                own = _distances(queries.astype(float), pivots[row["pivot"]][None])[:, 0]
                square = (queries.astype(float) ** 2).sum(axis=1)
                limit = np.frombuffer(row["limits"], float).copy()
                best = [(np.zeros(0), np.zeros(0, np.int64))] * len(query_ids)
                rings = range(0, len(ids), RING)
                for low in sorted(rings, key=lambda i: abs(far[i] - np.median(own))):
                    ring = slice(low, low + RING)
                    gap = np.maximum(0, np.maximum(far[low] - own, own - far[ring][-1]) - 1e-6)
                    part = vectors[ring]
                    bound = (square + (part.astype(float) ** 2).sum(axis=1).max() - gap ** 2) / 2
                    active = np.flatnonzero(bound + 1e-6 * (1 + np.abs(bound)) >= limit)
                    if not len(active):
                        continue
                    scores = queries[active] @ part.T
                    for i, score in zip(active.tolist(), scores):
                        use = np.flatnonzero((score >= limit[i]) & (ids[ring] != query_ids[i]))
                        if len(use):
                            score = np.concatenate([best[i][0], score[use]])
                            names = np.concatenate([best[i][1], ids[ring][use]])
                            order = np.lexsort((names, -score))[:k]
                            best[i] = score[order], names[order]
                            if len(order) == k:
                                limit[i] = max(limit[i], float(score[order[-1]]))
                for i, (score, names) in enumerate(best):
                    found.append((np.full(len(names), query_ids[i]), names, score.astype(np.int64)))
            columns = [np.concatenate(c) for c in zip(*found)] or [np.zeros(0, np.int64)] * 3
            yield pa.record_batch([pa.array(c) for c in columns], ["query_id", "vec_id", "score"])
    return run


def _best(rows: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return rows.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)


def top_k(vectors: DataFrame, is_query: str, k: int = 20) -> DataFrame:
    """The ``k`` vectors of largest inner product for every query vector.

    ``vectors`` has vec_id (integer) and vector (array of integers); rows that
    meet the SQL condition ``is_query`` are searched for among all others.
    Returns query_id, rank (from 1), vec_id and score, ties to the smaller
    vec_id, fewer rows where there are fewer others.

    Vectors belong to the nearest of ``PIVOTS`` pivots, picked from a hashed
    sample of at most ``PIVOT_ROWS`` rows; the sample affects speed only. A
    pivot's vectors lie in blocks of about ``BLOCK_ROWS``, as many as it
    needs, so equal or crowded vectors do not gather in one task. Queries are
    first searched for in their own block. Its ``k``-th best score then rules
    out blocks and rings elsewhere, and the rest is searched in full.

    Rows with a null id or vector, or a null in it, take no part, nor do
    vectors of another length than most of the sample. Repeated ids are found
    as often as they occur, but never by a query of their own id.
    """
    spark = vectors.sparkSession
    rows = (vectors.select(F.col("vec_id").cast("long"), F.col("vector").cast("array<long>"))
            .filter("vec_id is not null and vector is not null and not exists(vector, x -> x is null)"))
    sample = [r[0] for r in rows.orderBy(F.xxhash64("vec_id"), "vec_id").limit(PIVOT_ROWS).select("vector").collect()]
    schema = "query_id long, rank int, vec_id long, score long"
    length = max((len(v) for v in sample), key=[len(v) for v in sample].count, default=0)
    if not length:
        return spark.createDataFrame([], schema)
    pivots = choose_pivots(np.array([v for v in sample if len(v) == length], dtype=float))
    placed = saved(map_batches(rows.filter(F.size("vector") == length), _nearest_pivot(pivots),
                               "vec_id long, vector array<long>, pivot int, distance double"), "placed")
    parts = placed.groupBy("pivot").agg(F.ceil(F.count("*") / BLOCK_ROWS).alias("parts"))
    block = F.col("pivot") * F.lit(1 << 32) + F.pmod(F.xxhash64("vec_id"), F.col("parts"))
    placed = placed.join(F.broadcast(parts), "pivot").withColumn("block", block).drop("parts")
    ship_package(spark)
    index = saved(placed.groupBy("block").applyInPandas(_block, _BLOCK), "index")
    norm = index.agg(F.max("norm")).first()[0] or 0.0
    queries = placed.filter(is_query).select("block", "vec_id", "vector")
    columns = ["query_ids", "queries", "limits", "pivot", "ids", "vectors", "distances"]

    def scored(limits: DataFrame, where) -> DataFrame:
        aims = (queries.join(limits, queries["vec_id"] == limits["query_id"], "left")
                .select("block", "vec_id", "vector", F.col("score").cast("double").alias("limit"))
                .groupBy("block").applyInPandas(_aim(pivots, norm), _AIM))
        return map_batches(aims.join(index, "pivot").filter(where).select(columns), _search(pivots, k),
                           "query_id long, vec_id long, score long")

    home = saved(_best(scored(spark.createDataFrame([], "query_id long, score long"), "home = block"), k), "home")
    limits = home.filter(F.col("rank") == k).select("query_id", "score").distinct()
    others = scored(limits, "home <> block and near <= high and far >= low")
    return _best(home.drop("rank").union(others), k).select("query_id", F.col("rank").cast("int"), "vec_id", "score")
