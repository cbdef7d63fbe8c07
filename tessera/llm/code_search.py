"""Approximate nearest neighbours by multi-index hashing of binary codes."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from tessera.llm.texts import map_batches, saved

BITS = 256
SUBSTRINGS = BITS // 16
SAMPLE_ROWS = 4096
TRIAL_QUERIES = 64
RECALL = 0.98
SHARD_ROWS = 1 << 14
QUERIES_AT_ONCE = 64
PAIRS_AT_ONCE = 1 << 16

_FOUND = "query_id long, vec_id long, score double, distance int"


def learn_codes(sample: np.ndarray, rounds: int = 30) -> np.ndarray:
    """Directions whose signs are the bits of a vector's code, one column each.

    The sample is turned onto its principal axes, then by rotations that bring
    it close to the corners of a cube, so that signs lose little. Each rotation
    starts from another random one; together they give ``BITS`` bits.
    """
    axes = np.linalg.svd(sample, full_matrices=False)[2][:BITS].T
    turned = sample @ axes
    rng = np.random.default_rng(7)
    parts = []
    for _ in range(-(-BITS // axes.shape[1])):
        rotation = np.linalg.qr(rng.normal(size=(axes.shape[1],) * 2))[0]
        for _ in range(rounds):
            left, _, right = np.linalg.svd(turned.T @ np.sign(turned @ rotation))
            rotation = left @ right
        parts.append(axes @ rotation)
    return np.concatenate(parts, axis=1)[:, :BITS]


def _matrix(batch: pa.RecordBatch) -> np.ndarray:
    return batch.column("vector").flatten().to_numpy().reshape(batch.num_rows, -1)


def _coded(directions: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                if (batch.column("vector").value_lengths().to_numpy() != len(directions)).any():
                    raise ValueError(f"all vectors need the length {len(directions)}")
                bits = np.packbits(_matrix(batch) @ directions > 0, axis=1)
                yield batch.append_column("code", pa.array(list(map(bytes, bits)), pa.binary()))
    return run


def substring_radii(radius: int) -> list[int]:
    """Distances to probe each substring to, so that no code within ``radius`` is missed.

    A code farther than that in every substring has more than ``radius``
    different bits in all. A substring with -1 needs no probe.
    """
    least, more = divmod(radius + 1, SUBSTRINGS)
    return [least - (j >= more) for j in range(SUBSTRINGS)]


class _Shard:
    """Vectors with an index of each substring of their codes."""

    def __init__(self, batches: list[pa.RecordBatch]):
        self.ids = np.concatenate([b.column("vec_id").to_numpy() for b in batches])
        self.vectors = np.concatenate([_matrix(b) for b in batches])
        self.codes = _codes(batches)
        self.tables = [np.unique(column, return_inverse=True) for column in self.codes.view(np.uint16).T]

    def within(self, codes: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Pairs of a query and a row whose codes differ in at most ``radius`` bits, and in how many."""
        probed = np.zeros((len(codes), len(self.ids)), dtype=bool)
        for own, (values, places), reach in zip(codes.view(np.uint16).T, self.tables, substring_radii(radius)):
            if reach >= 0:
                probed |= (np.bitwise_count(own[:, None] ^ values) <= reach)[:, places]
        query, row = np.nonzero(probed)
        distance = np.bitwise_count(codes[query] ^ self.codes[row]).sum(axis=1, dtype=np.int32)
        near = distance <= radius
        return query[near], row[near], distance[near]

    def nearest(self, queries: pa.RecordBatch, radius: int, k: int) -> pa.RecordBatch:
        """The ``k`` best of the rows within ``radius`` of each query by exact inner product."""
        ids, vectors = queries.column("vec_id").to_numpy(), _matrix(queries)
        query, row, distance = self.within(_codes([queries]), radius)
        other = ids[query] != self.ids[row]
        query, row, distance = query[other], row[other], distance[other]
        score = np.concatenate([np.zeros(0)] + [
            (vectors[query[i:i + PAIRS_AT_ONCE]] * self.vectors[row[i:i + PAIRS_AT_ONCE]]).sum(axis=1)
            for i in range(0, len(query), PAIRS_AT_ONCE)])
        order = np.lexsort((self.ids[row], -score, query))
        query = query[order]
        best = order[np.arange(len(order)) - np.searchsorted(query, query) < k]
        query = np.searchsorted(query, np.arange(len(ids) + 1))
        query = np.repeat(np.arange(len(ids)), np.minimum(np.diff(query), k))
        return pa.record_batch({"query_id": ids[query], "vec_id": self.ids[row[best]], "score": score[best],
                                "distance": distance[best]})


def _codes(batches: list[pa.RecordBatch]) -> np.ndarray:
    data = b"".join(code for b in batches for code in b.column("code").to_pylist())
    return np.frombuffer(data, np.uint64).reshape(-1, BITS // 64)


def _search(radius: int, k: int):
    """Reads the vectors of a shard, then searches for one run of queries after another."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, rows, number = None, [], None
        for batch in batches:
            shards = batch.column("shard").to_numpy() * 2 + batch.column("is_query").to_numpy(zero_copy_only=False)
            cuts = [0, *(np.flatnonzero(np.diff(shards)) + 1).tolist(), batch.num_rows]
            for low, high in zip(cuts, cuts[1:]):
                part = batch.slice(low, high - low)
                if low == high:
                    continue
                if number != shards[low] // 2:
                    shard, rows, number = None, [], shards[low] // 2
                if shards[low] % 2 == 0:
                    rows.append(part)
                elif rows:
                    shard = shard or _Shard(rows)
                    for i in range(0, part.num_rows, QUERIES_AT_ONCE):
                        yield shard.nearest(part.slice(i, QUERIES_AT_ONCE), radius, k)
    return run


def approximate_top_k(vectors: DataFrame, is_query: str, k: int = 20) -> DataFrame:
    """The ``k`` vectors found with the largest inner product for every query vector.

    ``vectors`` has vec_id (integer) and vector (array of numbers, all of one
    length); rows that meet the SQL condition ``is_query`` are searched for
    among all others. Returns query_id, rank (from 1), vec_id and score, the
    inner product in double precision, ties to the smaller vec_id. A query that
    has fewer others within reach gets fewer rows.

    Codes of ``BITS`` bits are learnt from a hashed sample of at most
    ``SAMPLE_ROWS`` vectors. Every row is indexed, in shards of about
    ``SHARD_ROWS``, under each of the ``SUBSTRINGS`` parts of its code. A query
    visits each shard and probes the parts so far that no code within a
    certain number of different bits is missed; these rows are compared by
    their vectors. That number is set by trial: ``TRIAL_QUERIES`` vectors of
    the sample are compared with all rows, and the radius takes in the share
    ``RECALL`` of their true neighbours. So it follows the data at any size,
    and on vectors without structure the probes admit most codes.

    Rows take no part if their id or vector is null or if the vector is empty,
    all zeros, or holds a null or a value that is not finite. Vectors of
    different lengths raise an error. Repeated ids are found as often as they
    occur, but never by a query of their own id; as a query, an id stands for
    its first vector in array order. An empty table has no result.
    """
    spark = vectors.sparkSession
    rows = (vectors.select(F.col("vec_id").cast("long"), F.col("vector").cast("array<double>"))
            .filter("vec_id is not null and exists(vector, x -> x <> 0) and "
                    "forall(vector, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))"))
    sample = rows.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE_ROWS).collect()
    if not sample:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    length = len(sample[0].vector)
    directions = learn_codes(np.array([r.vector for r in sample if len(r.vector) == length]))
    coded = saved(map_batches(rows, _coded(directions), "vec_id long, vector array<double>, code binary"), "coded")
    shards = -(-coded.count() // SHARD_ROWS)
    index = coded.select(F.pmod(F.monotonically_increasing_id(), F.lit(shards)).alias("shard"),
                         F.lit(False).alias("is_query"), "*")

    def found(queries: DataFrame, radius: int) -> DataFrame:
        every = F.explode(F.sequence(F.lit(0).cast("long"), F.lit(shards - 1).cast("long")))
        sent = queries.select(every.alias("shard"), F.lit(True).alias("is_query"), "*")
        both = index.union(sent).repartition(shards, "shard").sortWithinPartitions("shard", "is_query")
        order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
        return (map_batches(both, _search(radius, k), _FOUND)
                .withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k))

    trials = coded.join(F.broadcast(spark.createDataFrame([(r.vec_id,) for r in sample[:TRIAL_QUERIES]], "vec_id long")),
                         "vec_id", "left_semi")
    distances = [r.distance for r in found(trials, BITS).select("distance").collect()]
    radius = int(np.ceil(np.quantile(distances, RECALL))) if distances else BITS
    queries = (coded.filter(is_query).groupBy("vec_id").agg(F.min(F.struct("vector", "code")).alias("first"))
               .select("vec_id", "first.*"))
    return found(queries, radius).select("query_id", F.col("rank").cast("int"), "vec_id", "score")
