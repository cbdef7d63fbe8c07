"""Clustering operators: nearest centres, costs, seeding, Lloyd rounds,
grid coresets and fair (two-colour) clustering.

Points are rows ``(id, colour, features array<double>)``. Centres are few
(``k``), so they travel to the tasks as a literal array and every
point-to-centre step is a projection without a shuffle; only centres and
per-cluster sums ever reach the driver.

Matching red with blue points is solved exactly inside blocks of a bounded
size: both colours are ordered by a locality key (a Z-order code of the
quantised features), cut into blocks by position, and each pair of blocks
is solved in its own task. Equal colour counts give equal blocks, so every
point is paired; only the total cost is approximate across blocks.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.operators.assignment import min_cost_assignment, transport
from tessera.operators.relational import with_position
from tessera.session import cut_lineage, ship_package

BLOCK = 256          # points per colour in one exactly-solved matching block
ZBITS = 20           # bits per dimension of the Z-order locality key


# ------------------------------------------------------------ geometry

def sq_dist(a: Column, b: Column) -> Column:
    return F.aggregate(F.zip_with(a, b, lambda x, y: (x - y) * (x - y)),
                       F.lit(0.0), lambda acc, v: acc + v)


def pair_distances(red: DataFrame, blue: DataFrame, p: float = 2.0, block: str | None = None,
                   broadcast_limit: int = 100_000) -> DataFrame:
    """``(red_id, blue_id, distance)`` for every red-blue pair (p-norm).

    With ``block``, only pairs sharing a block value are formed (an equi-join).
    Without it every pair is emitted, so the blue side must be small: it is
    broadcast after a size check.
    """
    r = red.select(F.col("id").alias("red_id"), F.col("features").alias("_rf"),
                   *([F.col(block).alias("_blk")] if block else []))
    b = blue.select(F.col("id").alias("blue_id"), F.col("features").alias("_bf"),
                    *([F.col(block).alias("_blk")] if block else []))
    if block:
        pairs = r.join(b, "_blk")
    else:
        n = b.count()
        if n > broadcast_limit:
            raise ValueError(f"{n} blue points: give a block column to pair within blocks")
        pairs = r.join(F.broadcast(b), how="inner")
    diff = F.zip_with("_rf", "_bf", lambda x, y: F.pow(F.abs(x - y), F.lit(p)))
    dist = F.pow(F.aggregate(diff, F.lit(0.0), lambda acc, v: acc + v), F.lit(1.0 / p))
    if p == 2.0:
        dist = F.sqrt(sq_dist(F.col("_rf"), F.col("_bf")))
    return pairs.select("red_id", "blue_id", dist.alias("distance"))


def centres_literal(centres: Sequence[Sequence[float]]) -> Column:
    return F.array(*[F.array(*[F.lit(float(v)) for v in c]) for c in centres]).cast("array<array<double>>")


def nearest(features: Column, centres: Sequence[Sequence[float]]) -> Column:
    """Struct (d2, i) of the nearest centre; the lowest index wins a tie. NULL without centres."""
    cs = centres_literal(centres)
    return F.array_min(F.transform(cs, lambda c, i: F.struct(sq_dist(features, c).alias("d2"),
                                                             i.alias("i"))))


def assign_nearest(points: DataFrame, centres: Sequence[Sequence[float]],
                   features: str = "features") -> DataFrame:
    """Adds ``cluster`` (index of the nearest centre) and ``distance``."""
    best = nearest(F.col(features), centres)
    return points.withColumn("_best", best).withColumn("cluster", F.col("_best.i").cast("int")) \
                 .withColumn("distance", F.sqrt("_best.d2")).drop("_best")


def with_centre(assigned: DataFrame, centres: Sequence[Sequence[float]],
                names: Sequence[str]) -> DataFrame:
    """Adds the assigned centre's coordinates as columns ``names``."""
    cs = centres_literal(centres)
    centre = F.element_at(cs, F.col("cluster") + 1)
    return assigned.select("*", *[F.element_at(centre, i + 1).alias(n)
                                  for i, n in enumerate(names)])


def clustering_cost(assigned: DataFrame, weight: str | None = None) -> DataFrame:
    """Points, weighted sum of distances and of squared distances."""
    w = F.col(weight) if weight else F.lit(1.0)
    return assigned.agg(F.count(F.lit(1)).alias("points"),
                        F.coalesce(F.sum(w * F.col("distance")), F.lit(0.0)).alias("cost"),
                        F.coalesce(F.sum(w * F.col("distance") * F.col("distance")), F.lit(0.0))
                        .alias("squared_cost"))


def cluster_balance(assigned: DataFrame, k: int) -> DataFrame:
    """Per cluster 0..k-1: married (colour 1) and single (colour 0) counts and
    min(m/s, s/m), 0 when either is 0; empty clusters included."""
    counts = assigned.groupBy("cluster").agg(F.count_if(F.col("colour") == 1).alias("married"),
                                             F.count_if(F.col("colour") == 0).alias("single"))
    ids = assigned.sparkSession.range(k).select(F.col("id").cast("int").alias("cluster"))
    out = ids.join(counts, "cluster", "left").fillna(0, ["married", "single"])
    m, s = F.col("married").cast("double"), F.col("single").cast("double")
    bal = F.when((m == 0) | (s == 0), F.lit(0.0)).otherwise(F.least(m / s, s / m))
    return out.select("cluster", "married", "single", bal.alias("balance"))


def cluster_sums(assigned: DataFrame, dim: int, weight: str | None = None) -> dict[int, tuple]:
    """Per cluster: total weight and weighted feature sums (k rows collected)."""
    w = F.col(weight) if weight else F.lit(1.0)
    rows = assigned.groupBy("cluster").agg(
        F.sum(w).alias("w"), F.count(F.lit(1)).alias("n"),
        *[F.sum(w * F.col("features")[i]).alias(f"s{i}") for i in range(dim)]).collect()
    return {r.cluster: (r.w, r.n, [r[f"s{i}"] for i in range(dim)]) for r in rows}


def update_centres(assigned: DataFrame, centres: Sequence[Sequence[float]],
                   weight: str | None = None) -> tuple[list[list[float]], list[int]]:
    """Mean of each cluster's points; an empty cluster keeps its centre."""
    dim = len(centres[0])
    sums = cluster_sums(assigned, dim, weight)
    new, counts = [], []
    for c, old in enumerate(centres):
        if c in sums and sums[c][0]:
            w, n, s = sums[c]
            new.append([x / w for x in s])
            counts.append(n)
        else:
            new.append(list(old))
            counts.append(0)
    return new, counts


def uniform(id_col: str | Column, seed: int, round_no: int) -> Column:
    """A uniform number in (0, 1) hashed from the id, seed and round."""
    c = F.col(id_col) if isinstance(id_col, str) else id_col
    bits = F.shiftrightunsigned(F.xxhash64(c, F.lit(seed), F.lit(round_no)), 11)
    return (bits.cast("double") + 0.5) / float(1 << 53)


def seed_centres(points: DataFrame, k: int, seed: int = 42, weight: str | None = None,
                 id_col: str = "id") -> list[tuple[int, list[float]]]:
    """k-means++ seeding: the first centre drawn by weight, each next one with
    probability proportional to weight x squared distance to the nearest
    chosen centre (points at distance 0 are never drawn again).

    Each draw is an exponential race, the minimum of -ln(u) / (w d^2) over
    the points, so it is one aggregate per centre. Stops early when every
    point coincides with a chosen centre.
    """
    w = F.col(weight) if weight else F.lit(1.0)
    chosen: list[tuple[int, list[float]]] = []
    for r in range(k):
        u = uniform(id_col, seed, r)
        if chosen:
            d2 = nearest(F.col("features"), [c for _, c in chosen])["d2"]
            key = -F.log(u) / (w * d2)
            cand = points.where((d2 > 0) & (w > 0))
        else:
            key = -F.log(u) / w
            cand = points.where(w > 0)
        row = cand.select(F.min_by(F.struct(F.col(id_col).alias("id"), "features"), key)
                          .alias("p")).first()
        if row is None or row.p is None:
            break
        chosen.append((row.p.id, list(row.p.features)))
    return chosen


def lloyd(points: DataFrame, centres: Sequence[Sequence[float]], max_rounds: int,
          weight: str | None = None) -> tuple[list[list[float]], int, bool]:
    """Lloyd refinement: assign to the nearest centre, move each centre to
    its (weighted) mean; stops when the centres no longer move."""
    cur = [list(c) for c in centres]
    if not cur:
        return cur, 0, True
    for r in range(1, max_rounds + 1):
        new, _ = update_centres(assign_nearest(points, cur), cur, weight)
        if new == cur:
            return cur, r, True
        cur = new
    return cur, max_rounds, False


# ------------------------------------------------------------ coresets

def _bounds(points: DataFrame, dim: int, by: str | None) -> dict:
    keys = [by] if by else []
    rows = points.groupBy(*keys).agg(*[F.min(F.col("features")[i]).alias(f"lo{i}") for i in range(dim)],
                                     *[F.max(F.col("features")[i]).alias(f"hi{i}") for i in range(dim)]
                                     ).collect()
    return {(r[by] if by else None): ([r[f"lo{i}"] for i in range(dim)],
                                      [r[f"hi{i}"] for i in range(dim)]) for r in rows}


def _group_case(by: str | None, values: dict, make) -> Column:
    if not values:  # a table without rows
        return F.lit(None).cast("array<long>")
    if by is None:
        return make(values[None])
    out = None
    for g, v in values.items():
        cond = F.col(by).isNull() if g is None else (F.col(by) == F.lit(g))
        out = F.when(cond, make(v)) if out is None else out.when(cond, make(v))
    return out


def cell_of(dim: int, bounds: tuple, level: int) -> Column:
    """Grid cell at ``level``: the axes are halved in turn, so dimension d
    has ``level // dim`` (+1 for the first ``level % dim``) bits."""
    lo, hi = bounds
    parts = []
    for d in range(dim):
        bits = level // dim + (1 if d < level % dim else 0)
        span = (hi[d] - lo[d]) or 1.0
        cells = float(1 << bits)
        q = F.floor((F.col("features")[d] - F.lit(lo[d])) / F.lit(span) * F.lit(cells))
        parts.append(F.least(F.greatest(q, F.lit(0)), F.lit(int(cells) - 1)).cast("long"))
    return F.array(*parts)


class GridCoreset:
    """Per-group grid levels chosen for a coreset, and its rows."""

    def __init__(self, by: str | None, dim: int, bounds: dict, levels: dict, rows: DataFrame):
        self.by, self.dim, self.bounds, self.levels, self.rows = by, dim, bounds, levels, rows

    def cell(self) -> Column:
        return _group_case(self.by, {g: (self.bounds[g], self.levels[g]) for g in self.levels},
                           lambda v: cell_of(self.dim, v[0], v[1]))

    def rep_id(self) -> Column:
        g = F.col(self.by) if self.by else F.lit(0)
        return F.xxhash64(g, self.cell())


def build_coreset(points: DataFrame, size: int, by: str | None = None,
                  max_level: int = 60) -> GridCoreset:
    """At most ``size`` weighted centroids per group, weights summing to the
    group's row count.

    Points are hashed to nested grid cells; per group the finest level with at
    most ``size`` occupied cells is found by binary search (one aggregate of
    distinct cells per probe), and each cell keeps its count, feature sums
    and sum of squared norms, which add up in any order.
    """
    first = points.select("features").first()
    dim = len(first[0]) if first else 0
    bounds = _bounds(points, dim, by) if first else {}
    lo = {g: 0 for g in bounds}
    hi = {g: max_level for g in bounds}
    while any(lo[g] < hi[g] for g in bounds):
        probe = {g: (lo[g] + hi[g] + 1) // 2 for g in bounds}
        cell = _group_case(by, {g: (bounds[g], probe[g]) for g in bounds},
                           lambda v: cell_of(dim, v[0], v[1]))
        keys = [by] if by else []
        counts = points.select(*keys, cell.alias("_cell")).groupBy(*keys, "_cell").count() \
                       .groupBy(*keys).count().collect()
        n_cells = {(r[by] if by else None): r["count"] for r in counts}
        for g in bounds:
            if lo[g] >= hi[g]:
                continue
            if n_cells.get(g, 0) <= size:
                lo[g] = probe[g]
            else:
                hi[g] = probe[g] - 1
    core = GridCoreset(by, dim, bounds, lo, None)
    keys = [by] if by else []
    rows = points.withColumn("rep_id", core.rep_id()).groupBy(*keys, "rep_id").agg(
        F.count(F.lit(1)).alias("weight"),
        F.sum(F.aggregate("features", F.lit(0.0), lambda a, x: a + x * x)).alias("sq_norm"),
        *[F.sum(F.col("features")[i]).alias(f"_s{i}") for i in range(dim)])
    rows = rows.select(*keys, "rep_id", "weight",
                       F.array(*[F.col(f"_s{i}") / F.col("weight") for i in range(dim)])
                       .cast("array<double>").alias("features"), "sq_norm")
    core.rows = rows
    return core


def coreset_membership(points: DataFrame, core: GridCoreset) -> DataFrame:
    """Each point's representative id; computed from its cell, no join."""
    return points.withColumn("rep_id", core.rep_id())


def expand_weights(coreset: DataFrame, chunk: int = 10_000) -> DataFrame:
    """Each row repeated ``floor(weight)`` times, in chunks so that a heavy
    representative is spread over tasks."""
    whole = F.floor(F.col("weight")).cast("long")
    chunks = coreset.withColumn("_whole", whole).where(F.col("_whole") > 0).withColumn(
        "_chunk", F.explode(F.sequence(F.lit(0).cast("long"),
                                       F.ceil(F.col("_whole") / chunk).cast("long") - 1)))
    sized = chunks.withColumn("_n", F.least(F.lit(chunk).cast("long"),
                                            F.col("_whole") - F.col("_chunk") * chunk))
    spread = sized.repartition("rep_id", "_chunk")
    return spread.withColumn("_copy", F.explode(F.sequence(F.lit(1).cast("long"), F.col("_n")))) \
                 .drop("_whole", "_chunk", "_n", "_copy")


# ------------------------------------------------------------ matching

def zorder_key(features: Column, lo: Sequence[float], hi: Sequence[float],
               bits: int = ZBITS) -> Column:
    """Z-order code of the features quantised from ``lo`` on one common
    scale (the widest range), so the order follows unscaled Euclidean
    distance: a feature with a small range only fills the low bits."""
    dim = len(lo)
    bits = min(bits, 62 // dim)
    top = (1 << bits) - 1
    common = max((h - l) for l, h in zip(lo, hi)) or 1.0
    qs = []
    for d in range(dim):
        span = common
        q = F.floor((features[d] - F.lit(lo[d])) / F.lit(span) * F.lit(float(top)))
        qs.append(F.least(F.greatest(q, F.lit(0)), F.lit(top)).cast("long"))
    code = F.lit(0).cast("long")
    for b in range(bits):
        for d in range(dim):
            bit = F.shiftright(qs[d], b).bitwiseAND(F.lit(1))
            code = code.bitwiseOR(F.shiftleft(bit, b * dim + d))
    return code


def _blocked(points: DataFrame, key: Column, block: int) -> DataFrame:
    keyed = points.withColumn("_key", key)
    pos = with_position(keyed, ["_key", "id"], by=["colour"], name="_pos")
    return pos.withColumn("block", F.floor(F.col("_pos") / block).cast("long")).drop("_pos")


_PAIR_SCHEMA = ("red_id long, blue_id long, cost double, cluster int, "
                "red_features array<double>, blue_features array<double>")


def _solver(centres):
    def solve(red: pd.DataFrame, blue: pd.DataFrame) -> pd.DataFrame:
        red = red.rename(columns={"rid": "id", "rf": "features"}).sort_values("id") \
                 .reset_index(drop=True)
        blue = blue.rename(columns={"bid": "id", "bf": "features"}).sort_values("id") \
                   .reset_index(drop=True)
        R = np.stack(red["features"].to_numpy()) if len(red) else np.zeros((0, 1))
        B = np.stack(blue["features"].to_numpy()) if len(blue) else np.zeros((0, 1))
        best = None
        if len(red) and len(blue):
            if centres is None:
                cost = np.sqrt(((R[:, None, :] - B[None, :, :]) ** 2).sum(-1))
            else:
                C = np.asarray(centres)
                dr = np.sqrt(((R[:, None, :] - C[None]) ** 2).sum(-1))
                db = np.sqrt(((B[:, None, :] - C[None]) ** 2).sum(-1))
                joint = dr[:, None, :] + db[None, :, :]
                cost = joint.min(-1)
                best = joint.argmin(-1)
            pairs = min_cost_assignment(cost)
        else:
            pairs = []
        out = []
        used_r, used_b = set(), set()
        for i, j in pairs:
            used_r.add(i)
            used_b.add(j)
            out.append((int(red.id[i]), int(blue.id[j]), float(cost[i, j]),
                        int(best[i, j]) if best is not None else None,
                        list(R[i]), list(B[j])))
        for i in range(len(red)):
            if i not in used_r:
                out.append((int(red.id[i]), None, None, None, list(R[i]), None))
        for j in range(len(blue)):
            if j not in used_b:
                out.append((None, int(blue.id[j]), None, None, None, list(B[j])))
        return pd.DataFrame(out, columns=["red_id", "blue_id", "cost", "cluster",
                                          "red_features", "blue_features"])
    return solve


def _chunk_solver(centres):
    """Solves one chunk holding points of both colours."""
    solve = _solver(centres)

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        red = pdf[pdf.colour == 1].rename(columns={"id": "rid", "features": "rf"})
        blue = pdf[pdf.colour == 0].rename(columns={"id": "bid", "features": "bf"})
        return solve(red[["rid", "rf"]], blue[["bid", "bf"]])
    return run


def _rank_aligned(points: DataFrame, key: Column, centres, block: int) -> DataFrame:
    """Pairs block i of red with block i of blue, blocks cut by rank in each
    colour; pairs min(red, blue) points whatever their layout."""
    blocked = cut_lineage(_blocked(points, key, block))
    red = blocked.where(F.col("colour") == 1).select(
        F.col("block").alias("rblock"), F.col("id").alias("rid"), F.col("features").alias("rf"))
    blue = blocked.where(F.col("colour") == 0).select(
        F.col("block").alias("bblock"), F.col("id").alias("bid"), F.col("features").alias("bf"))
    return red.groupBy("rblock").cogroup(blue.groupBy("bblock")).applyInPandas(
        lambda r, bl: _solver(centres)(r, bl), _PAIR_SCHEMA)


def match_pairs(points: DataFrame, centres: Sequence[Sequence[float]] | None = None,
                block: int = BLOCK, rounds: int = 6, min_progress: float = 0.05) -> DataFrame:
    """One-to-one pairs of red (colour 1) and blue (colour 0) points of least
    total cost within bounded chunks.

    Without ``centres`` the cost is the Euclidean distance; with them it is
    min over centres c of d(r, c) + d(b, c), and ``cluster`` is that best
    centre (lowest index on ties). Both colours are ordered together by a
    locality key and cut into chunks of ``2 * block`` points, each solved
    exactly in its own task; points left unpaired (a chunk rarely holds
    equal colours) are re-ordered and re-chunked in later rounds. When a
    round pairs few points, the rest is paired block by block by rank
    within each colour, which pairs min(red, blue) points. Unpaired surplus
    points are returned with a NULL partner.
    """
    ship_package(points.sparkSession)
    first = points.select("features").first()
    if first is None:
        return points.sparkSession.createDataFrame([], _PAIR_SCHEMA)
    dim = len(first[0])
    b = _bounds(points, dim, None)[None]
    if centres is None:
        key = zorder_key(F.col("features"), b[0], b[1])
    else:
        # nearest centre first (8 bits), then the Z-order code below it
        bits = min(ZBITS, 54 // dim)
        near = nearest(F.col("features"), centres)["i"].cast("long")
        key = F.shiftleft(near, bits * dim).bitwiseOR(
            zorder_key(F.col("features"), b[0], b[1], bits))
    remaining = points.select("id", "colour", "features")
    found = []
    for round_no in range(rounds + 1):
        counts = {r.colour: r["count"] for r in remaining.groupBy("colour").count().collect()}
        smaller = min(counts.get(0, 0), counts.get(1, 0))
        if smaller == 0 or round_no == rounds:
            break
        pos = with_position(remaining.withColumn("_key", key), ["_key", "id"], name="_pos")
        chunks = pos.select(F.floor(F.col("_pos") / (2 * block)).alias("_chunk"),
                            "id", "colour", "features")
        out = cut_lineage(chunks.groupBy("_chunk").applyInPandas(_chunk_solver(centres),
                                                                 _PAIR_SCHEMA))
        paired = out.where(F.col("red_id").isNotNull() & F.col("blue_id").isNotNull())
        found.append(paired)
        left = out.where(F.col("red_id").isNull() | F.col("blue_id").isNull())
        remaining = left.select(
            F.coalesce("red_id", "blue_id").alias("id"),
            F.when(F.col("red_id").isNotNull(), F.lit(1)).otherwise(F.lit(0)).alias("colour"),
            F.coalesce("red_features", "blue_features").alias("features"))
        if paired.count() < min_progress * smaller:
            counts = {r.colour: r["count"]
                      for r in remaining.groupBy("colour").count().collect()}
            smaller = min(counts.get(0, 0), counts.get(1, 0))
            break
    if smaller > 0:
        found.append(_rank_aligned(remaining, key, centres, block))
    else:
        # only one colour is left: nothing more can be paired
        found.append(remaining.select(
            F.when(F.col("colour") == 1, F.col("id")).alias("red_id"),
            F.when(F.col("colour") == 0, F.col("id")).alias("blue_id"),
            F.lit(None).cast("double").alias("cost"), F.lit(None).cast("int").alias("cluster"),
            F.when(F.col("colour") == 1, F.col("features")).alias("red_features"),
            F.when(F.col("colour") == 0, F.col("features")).alias("blue_features")))
    out = found[0]
    for f in found[1:]:
        out = out.unionByName(f)
    return out


def fairlets(points: DataFrame, block: int = BLOCK) -> DataFrame:
    """Matched red-blue pairs with their midpoints (unpaired points dropped)."""
    pairs = match_pairs(points, block=block).where(
        F.col("red_id").isNotNull() & F.col("blue_id").isNotNull())
    return pairs.select("red_id", "blue_id", F.col("cost").alias("distance"),
                        F.zip_with("red_features", "blue_features", lambda x, y: (x + y) / 2)
                        .alias("midpoint"))


def members(pairs: DataFrame, cluster: Column) -> DataFrame:
    """Per point of each pair: id, colour, partner id and cluster."""
    both = pairs.select(F.explode(F.array(
        F.struct(F.col("red_id").alias("id"), F.lit(1).alias("colour"),
                 F.col("blue_id").alias("partner_id"), cluster.alias("cluster"),
                 F.col("red_features").alias("features")),
        F.struct(F.col("blue_id").alias("id"), F.lit(0).alias("colour"),
                 F.col("red_id").alias("partner_id"), cluster.alias("cluster"),
                 F.col("blue_features").alias("features")))).alias("m")).select("m.*")
    return both.where(F.col("id").isNotNull())


def fairlet_kmeans(points: DataFrame, k: int, seed: int = 42, block: int = BLOCK):
    """Centres seeded on fairlet midpoints; both members follow their
    midpoint's nearest centre. Returns (members, centres)."""
    pairs = cut_lineage(match_pairs(points, block=block))
    paired = pairs.where(F.col("red_id").isNotNull() & F.col("blue_id").isNotNull())
    mids = paired.select(F.col("red_id").alias("id"),
                         F.zip_with("red_features", "blue_features", lambda x, y: (x + y) / 2)
                         .alias("features"))
    centres = [c for _, c in seed_centres(mids, k, seed)]
    mid = F.zip_with("red_features", "blue_features", lambda x, y: (x + y) / 2)
    cluster = F.coalesce(nearest(mid, centres)["i"],
                         nearest(F.coalesce("red_features", "blue_features"), centres)["i"])
    return members(pairs, cluster.cast("int")), centres


def fair_assign(points: DataFrame, centres: Sequence[Sequence[float]],
                block: int = BLOCK) -> DataFrame:
    """Pairs red with blue at joint cost min_c d(r,c) + d(b,c) and sends each
    pair to that centre; an unpaired point goes to its nearest centre."""
    pairs = match_pairs(points, centres=centres, block=block)
    alone = nearest(F.coalesce("red_features", "blue_features"), centres)["i"]
    return members(pairs, F.coalesce(F.col("cluster"), alone).cast("int"))


def weighted_fair_centres(red_core: DataFrame, blue_core: DataFrame, k: int,
                          seed: int = 42) -> list[list[float]]:
    """Centres from two weighted summaries: weights are matched weight to
    weight (a representative's weight may be split across partners), and
    k-means++ seeding runs on the flow-weighted midpoints.

    Both summaries are bounded by their size, so the matching runs in one
    task.
    """
    ship_package(red_core.sparkSession)
    both = red_core.select(F.lit(1).alias("colour"), "rep_id", "weight", "features").unionByName(
        blue_core.select(F.lit(0).alias("colour"), "rep_id", "weight", "features"))

    def flows(pdf: pd.DataFrame) -> pd.DataFrame:
        r = pdf[pdf.colour == 1].reset_index(drop=True)
        b = pdf[pdf.colour == 0].reset_index(drop=True)
        if not len(r) or not len(b):
            return pd.DataFrame({"id": [], "weight": [], "features": []})
        R, B = np.stack(r.features.to_numpy()), np.stack(b.features.to_numpy())
        cost = np.sqrt(((R[:, None] - B[None]) ** 2).sum(-1))
        out = []
        for i, j, amt in transport(cost, r.weight.to_numpy(), b.weight.to_numpy()):
            out.append((len(out), float(amt), list((R[i] + B[j]) / 2)))
        return pd.DataFrame(out, columns=["id", "weight", "features"])
    mids = both.withColumn("_g", F.lit(0)).groupBy("_g").applyInPandas(
        lambda pdf: flows(pdf.drop(columns=["_g"])),
        "id long, weight double, features array<double>")
    mids = cut_lineage(mids)
    return [c for _, c in seed_centres(mids, k, seed, weight="weight")]


def fair_report(assigned: DataFrame, k: int) -> dict:
    """Total distance and overall balance of a fair assignment."""
    cost = clustering_cost(assigned).first()
    bal = cluster_balance(assigned, k).agg(F.min("balance")).first()[0]
    return {"points": cost.points, "total_distance": cost.cost, "balance": bal}

