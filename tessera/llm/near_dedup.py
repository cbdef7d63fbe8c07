"""Near-duplicate detection with one-permutation hashing."""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window, functions as F

from tessera.llm.components import components
from tessera.llm.texts import (
    blocks, likely_among, map_batches, mix, prefix_sums, saved, span_hashes, word_spans)
from tessera.session import ship_package

SHINGLE_WORDS = 5
MINIMA = 252
MISSED = 1e-5
STAR = 1024
BLOCK = 256
BLOCK_SHINGLES = 1 << 19

_WEIGHTS = mix(np.arange(1, 65, dtype=np.uint64)) | np.uint64(1)


def shingle_sets(data: np.ndarray, offsets: np.ndarray, width: int = SHINGLE_WORDS) -> list[np.ndarray]:
    """Per row, the sorted distinct 64-bit hashes of its ``width``-word shingles.

    A-Z counts as a-z. A row of fewer words has one shingle, all of them; a
    row without words has none.
    """
    starts, ends, firsts = word_spans(data, offsets)
    words = span_hashes(prefix_sums(data, fold_case=True), starts, ends)
    runs = np.zeros(max(len(words) - width + 1, 0), dtype=np.uint64)
    for i in range(width):
        runs += words[i:i + len(runs)] * _WEIGHTS[i]
    runs = mix(runs)
    sets = []
    for low, high in zip(firsts[:-1].tolist(), firsts[1:].tolist()):
        if high - low >= width:
            sets.append(np.unique(runs[low:high - width + 1]))
        elif high > low:
            short = (words[low:high] * _WEIGHTS[:high - low]).sum(dtype=np.uint64, keepdims=True)
            sets.append(mix(short + np.uint64(high - low)))
        else:
            sets.append(words[:0])
    return sets


def _densify(bins: np.ndarray, filled: np.ndarray) -> None:
    """Fills each empty bin from a bin drawn by its own random sequence.

    All rows share the sequences, so two sets borrow alike, and every filled
    bin is equally likely to lend: the estimate stays unbiased for short sets.
    """
    row, column = np.nonzero(~filled)
    attempt = np.uint64(0)
    while len(row):
        attempt += np.uint64(1)
        lender = (mix(column.astype(np.uint64) * np.uint64(1 << 32) + attempt)
                  % np.uint64(bins.shape[1])).astype(np.int64)
        found = filled[row, lender]
        bins[row[found], column[found]] = mix(bins[row[found], lender[found]] + attempt)
        row, column = row[~found], column[~found]


def band_layout(percent: int) -> tuple[int, int]:
    """Bands and rows per band: the longest bands that miss a pair at ``percent`` % at most once in 100,000."""
    for rows in (7, 6, 4, 3, 2):
        if (1 - (percent / 100) ** rows) ** (MINIMA // rows) <= MISSED:
            return MINIMA // rows, rows
    return MINIMA, 1


def band_keys(sets: list[np.ndarray], bands: int, rows: int) -> np.ndarray:
    """One hash per set and band of one-permutation minima.

    The hash range is cut into ``bands * rows`` bins; the sets are sorted, so
    a bin's minimum is the first value at or after its lower edge.
    """
    size = bands * rows
    edges = np.arange(size, dtype=np.uint64) * np.uint64((1 << 64) // size)
    bins = np.zeros((len(sets), size), dtype=np.uint64)
    filled = np.zeros((len(sets), size), dtype=bool)
    for i, values in enumerate(sets):
        at = np.searchsorted(values, edges)
        filled[i] = np.diff(at, append=len(values)) > 0
        bins[i] = values[np.minimum(at, len(values) - 1)]
    _densify(bins, filled)
    bins = bins.reshape(len(sets), bands, rows)
    keys = np.broadcast_to(np.arange(bands, dtype=np.uint64), (len(sets), bands)).copy()
    for i in range(rows):
        keys = mix(keys + bins[:, :, i] * _WEIGHTS[i])
    return keys


def _linkable(size: int, percent: int) -> bool:
    """Whether a set of this size can reach the similarity with a different set."""
    return 100 * size >= percent * (size + 1)


def _sketches(percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, data, offsets in blocks(batch, "text"):
                sets = shingle_sets(data, offsets)
                able = [i for i, s in enumerate(sets) if _linkable(len(s), percent)]
                keys = [None] * len(sets)
                if able:
                    for i, row in zip(able, band_keys([sets[i] for i in able], *band_layout(percent)).view(np.int64)):
                        keys[i] = row
                yield pa.record_batch({
                    "doc_id": part.column("doc_id"),
                    "n_shingles": pa.array([len(s) for s in sets], pa.int64()),
                    "set_id": pa.array([blake2b(s.tobytes(), digest_size=16).digest() for s in sets], pa.binary()),
                    "bands": pa.array(keys, pa.list_(pa.int64())),
                })
    return run


def _confirmed(percent: int):
    """Links each text to its star's centre if they are alike enough.

    Rows come star by star, each with the centre's own text first, which is
    kept as a shingle set until the next star.
    """
    def alike(one: np.ndarray, other: np.ndarray) -> bool:
        common = len(np.intersect1d(one, other, assume_unique=True))
        return 100 * common >= percent * (len(one) + len(other) - common)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        centre, kept = None, []
        for batch in batches:
            for part, data, offsets in blocks(batch, "text"):
                found = []
                for a, b, own in zip(part.column("a").to_pylist(), part.column("b").to_pylist(),
                                     shingle_sets(data, offsets)):
                    if a == b:
                        kept = [*kept, own] if centre == a else [own]
                        centre = a
                    else:
                        centre = None  # the next row of a centre starts a new star
                        found.append(any(alike(k, own) for k in kept))
                pairs = part.select(["a", "b"]).filter(pc.not_equal(part.column("a"), part.column("b")))
                yield pairs.filter(pa.array(found, pa.bool_()))
    return run


def _with_centres(members: DataFrame) -> DataFrame:
    """Adds the smallest node of each bucket that has more than one, and the number of nodes."""
    centres = members.groupBy("bucket").agg(F.count("*").alias("n"), F.min("node").alias("centre"),
                                            F.min_by("size", "node").alias("centre_size"))
    return members.join(centres.filter("n > 1"), "bucket")


def _shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per shingle of each text, with the size of its set."""
    for batch in batches:
        for part, data, offsets in blocks(batch, "text"):
            sets = shingle_sets(data, offsets)
            sizes = np.array([len(s) for s in sets], np.int64)
            yield pa.record_batch({"node": part.column("node").take(pa.array(np.repeat(np.arange(len(sets)), sizes))),
                                   "size": pa.array(np.repeat(sizes, sizes)),
                                   "shingle": pa.array(np.concatenate(sets).view(np.int64))})


def common_counts(sets: list[np.ndarray], width: int = 4096) -> np.ndarray:
    """Number of values that every two of the sets share, ``width`` values at a time."""
    row = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, column, n = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    row, column = row[n[column] > 1], (np.cumsum(n > 1) - 1)[column[n[column] > 1]]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    common = np.zeros((len(sets), len(sets)), dtype=np.int64)
    for low in range(0, int(column[-1]) + 1 if len(column) else 0, width):
        own = slice(*np.searchsorted(column, [low, low + width]))
        has = np.zeros((len(sets), width), dtype=np.float32)
        has[row[own], column[own] - low] = 1
        common += (has @ has.T).astype(np.int64)
    return common


def _linked_within(percent: int):
    """Compares all texts of a table; links each to the first one reachable over confirmed pairs."""
    def run(table: pa.Table) -> pa.Table:
        nodes = table.column("node").to_numpy()
        sets = [s for batch in table.combine_chunks().to_batches() for _, d, o in blocks(batch, "text")
                for s in shingle_sets(d, o)]
        size = np.array([len(s) for s in sets], np.int64)
        common = common_counts(sets)
        a, b = np.nonzero(100 * common >= percent * (size[:, None] + size - common))
        first, before = np.arange(len(sets)), None
        while before is None or (first != before).any():
            before = first.copy()
            np.minimum.at(first, a, before[b])
        moved = first != np.arange(len(sets))
        return pa.table({"a": nodes[first[moved]], "b": nodes[moved]})
    return run


def _remaining_links(texts: DataFrame, percent: int) -> DataFrame:
    """Links that join the components of ``texts`` (node, component, text), whatever their number.

    Of two sets that are alike enough, each has one of the other's rarest
    shingles among its own rarest, so only texts that share such a shingle are
    compared. Shingles with the same texts count once. Many texts of one
    shingle are compared in pairs of blocks, each a task's work of its own and
    bounded in texts and in shingles.
    """
    shingles = saved(map_batches(texts.select("node", "text"), _shingles, "node long, size long, shingle long"),
                     "shingles")
    shared = shingles.groupBy("shingle").agg(F.count("*").alias("n"))
    rarest = Window.partitionBy("node").orderBy("n", "shingle")
    rare = (shingles.join(shared, "shingle").withColumn("place", F.row_number().over(rarest))
            .filter(f"n > 1 and place <= size - ceil({percent} * size / 100) + 1")
            .join(texts.select("node", "component"), "node").select("node", "component", "size", "shingle"))
    rare = saved(rare, "rare")
    groups = (rare.groupBy("shingle").agg(
        F.count("*").alias("n"), F.sum("size").alias("total"), F.min("component").alias("low"), F.max("component").alias("high"),
        F.sum(F.xxhash64("node").cast("decimal(38,0)")).alias("same")).filter("low <> high")
        .groupBy("same", "n", "total").agg(F.min("shingle").alias("shingle")))
    parts = F.ceil(F.greatest(F.col("n") / BLOCK, F.col("total") / BLOCK_SHINGLES)).cast("int")
    own = F.pmod(F.xxhash64("node"), parts).cast("int")
    other = F.explode(F.filter(F.sequence(F.lit(0), parts - 1), lambda j: (j != own) | (parts == 1)))
    cells = (rare.join(groups, "shingle").select("node", "shingle", own.alias("own"), other.alias("other"))
             .select("node", "shingle", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j")))
    ship_package(texts.sparkSession)
    return saved(cells.join(texts.select("node", "text"), "node").groupBy("shingle", "i", "j")
                 .applyInArrow(_linked_within(percent), "a long, b long").distinct(), "confirmed")


def near_duplicates(docs: DataFrame, percent: int = 85) -> DataFrame:
    """Groups documents whose 5-word shingle sets are ``percent`` % alike or more.

    ``docs`` has ``doc_id`` (integer) and ``text``; other columns are ignored.
    Returns doc_id, n_shingles (size of its set), component_id (the smallest
    doc_id reachable over links) and kept (doc_id = component_id).

    Documents with equal sets form one node, so copies cost nothing further.
    Nodes meet in the buckets of banded minima. Every bucket links its members
    to one centre, its smallest doc_id, and each link is confirmed on the full
    sets. Members that end in another component than their centre form a
    second star. Two documents at 85 % share 11 of 36 bands on average, none
    about once in a million. Where a bucket still holds several components,
    its members may be alike without being like a centre; these are compared
    with all others that share one of their rarest shingles. So groups on a
    common template are told apart without comparing each with each, and no
    link within a bucket is missed.

    A null or blank text has no shingles and is its own component. Rows that
    share a doc_id count as one document. A row without doc_id links with its
    exact copies only. An empty table gives an empty result.
    """
    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    sketches = saved(map_batches(rows, _sketches(percent),
                                 "doc_id long, n_shingles long, set_id binary, bands array<long>"), "sketches")
    nodes = (sketches.filter("n_shingles > 0 and doc_id is not null").groupBy("set_id")
             .agg(F.min(F.struct("doc_id", "n_shingles", "bands")).alias("first"))
             .select("set_id", "first.*"))
    nodes = saved(nodes, "nodes")
    members = nodes.select(F.col("doc_id").alias("node"), F.col("n_shingles").alias("size"),
                           F.explode("bands").alias("bucket"))
    members = saved(_with_centres(members), "buckets")
    wanted = members.select(F.col("node").alias("doc_id")).distinct()
    texts = saved(likely_among(rows, "doc_id", wanted).join(wanted, "doc_id"), "texts")

    def confirmed(stars: DataFrame) -> DataFrame:
        alike = f"node <> centre and 100 * least(size, centre_size) >= {percent} * greatest(size, centre_size)"
        pairs = saved(stars.filter(alike).groupBy(F.col("centre").alias("a"), F.col("node").alias("b"))
                      .agg(F.max("n").alias("n"))
                      .select("a", "b", F.pmod(F.xxhash64("b"), F.ceil(F.col("n") / STAR)).alias("part")), "pairs")
        rows = pairs.union(pairs.select("a", F.col("a").alias("b"), "part").distinct())
        whole = (rows.join(texts.select(F.col("doc_id").alias("b"), "text"), "b").select("a", "b", "part", "text")
                 .repartition("a", "part").sortWithinPartitions("a", "part", F.col("a") != F.col("b")))
        return saved(map_batches(whole.select("a", "b", "text"), _confirmed(percent), "a long, b long"), "confirmed")

    links = confirmed(members)
    groups = components(links)
    apart = (members.join(groups, "node", "left")
             .join(groups.select(F.col("node").alias("centre"), F.col("component").alias("centre_component")),
                   "centre", "left")
             .filter(F.coalesce("component", "node") != F.coalesce("centre_component", "centre"))
             .select("node", "size", "bucket"))
    links = links.union(confirmed(saved(_with_centres(apart), "buckets")))
    groups = components(links)
    others = members.filter("node <> centre").join(groups, "node", "left").select(
        "bucket", "node", F.coalesce("component", "node").alias("component"))
    several = (others.groupBy("bucket").agg(F.min("component").alias("low"), F.max("component").alias("high"))
               .filter("low <> high").select("bucket"))
    untested = saved(others.join(several, "bucket").select("node", "component").distinct()
                     .join(texts.select(F.col("doc_id").alias("node"), "text").dropDuplicates(["node"]), "node"),
                     "untested")
    if not untested.isEmpty():
        groups = components(links.union(_remaining_links(untested, percent)))
    found = (nodes.select("set_id", F.col("doc_id").alias("node")).join(groups, "node", "left")
             .select("set_id", F.coalesce("component", "node").alias("component")))
    return (sketches.select("doc_id", "n_shingles", "set_id").join(found, "set_id", "left")
            .select("doc_id", "n_shingles",
                    F.when(F.col("n_shingles") > 0, F.col("component")).otherwise(F.col("doc_id"))
                    .alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(False))))
