"""Clustering jobs over bank contacts.

Points are contacts with a known age, described by (age, balance,
duration) as unscaled doubles with Euclidean distance. For fair
clustering the colour is the marital status: exactly 'married' is colour 1
and exactly 'single' colour 0; other values are dropped. Each colour is cut
to its first m points by contact id, m being the smaller colour's count.
"""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import clustering as cl
from tessera.operators.relational import encode_groups, slice_per_group, value_at_position
from tessera.session import cut_lineage, scratch_path, ship_package, written
from tessera.sources import read_table

FEATURES = ["age", "balance", "duration"]
CENTRE_COLS = ["centre_age", "centre_balance", "centre_duration"]
K = 5
# Colour of each marital status taking part in fair clustering.
COLOURS = {"married": 1, "single": 0}
# Largest slice per colour for the all-pairs distance table.
MAX_PAIR_SLICE = 20_000


def contact_points(spark: SparkSession, data_dir: str, coloured: bool = True) -> DataFrame:
    """``(id, colour, features)`` of the contacts taking part."""
    c = read_table(spark, data_dir, "bank_contacts").where(F.col("age").isNotNull())
    if coloured:
        c = encode_groups(c, "marital", COLOURS)
    else:
        c = c.withColumn("colour", F.lit(None).cast("int"))
    return c.select(F.col("contact_id").alias("id"), "colour",
                    F.array(*[F.col(f).cast("double") for f in FEATURES]).alias("features"))


def equal_colours(points: DataFrame) -> DataFrame:
    """Each colour cut to its first m points by id, m the smaller count.

    Only the larger colour is cut, by a threshold on id found from bucket
    counts, so the cut is a filter rather than a numbering of every point.
    """
    counts = {r.colour: r["count"] for r in points.groupBy("colour").count().collect()}
    m = min(counts.get(0, 0), counts.get(1, 0))
    if m == 0:
        return points.limit(0)
    big = 1 if counts.get(1, 0) > counts.get(0, 0) else 0
    cut = value_at_position(points.where(F.col("colour") == big), "id", m)
    if cut is None:
        return points
    return points.where((F.col("colour") != big) | (F.col("id") < F.lit(cut)))


def _fair_points(spark, data_dir):
    return cut_lineage(equal_colours(contact_points(spark, data_dir)))


def first_centres(points: DataFrame, k: int = K) -> list[list[float]]:
    """Features of the k points with the lowest ids, in id order."""
    return [list(r.features) for r in points.orderBy("id").limit(k).collect()]


def _assigned_first(spark, data_dir):
    pts = contact_points(spark, data_dir)
    centres = first_centres(pts)
    return cl.assign_nearest(pts, centres), centres


def nearest_centre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every point's nearest of the first five points by id."""
    assigned, _ = _assigned_first(spark, data_dir)
    return assigned.select(F.col("id").alias("contact_id"), "cluster", "distance")


def clustering_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Points, total distance and total squared distance to the nearest centre."""
    assigned, _ = _assigned_first(spark, data_dir)
    return cl.clustering_cost(assigned)


def cluster_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Married and single counts and their balance in each cluster."""
    assigned, _ = _assigned_first(spark, data_dir)
    return cl.cluster_balance(assigned, K)


def cluster_centre_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each centre moved to the mean of its points; empty clusters stay."""
    assigned, centres = _assigned_first(spark, data_dir)
    means = assigned.groupBy("cluster").agg(
        F.count(F.lit(1)).alias("points"),
        *[F.avg(F.col("features")[i]).alias(f) for i, f in enumerate(FEATURES)])
    ids = spark.range(len(centres)).select(F.col("id").cast("int").alias("cluster"))
    old = cl.centres_literal(centres)
    out = ids.join(means, "cluster", "left")
    return out.select("cluster", F.coalesce("points", F.lit(0)).alias("points"), *[
        F.coalesce(F.col(f), F.element_at(F.element_at(old, F.col("cluster") + 1), i + 1)).alias(f)
        for i, f in enumerate(FEATURES)])


def equal_colour_slice(spark: SparkSession, data_dir: str, offset: int = 2000,
                       n: int = 1500) -> DataFrame:
    """Positions offset+1..offset+n of each colour, both cut to the smaller count."""
    pts = contact_points(spark, data_dir)
    sl = slice_per_group(pts, ["colour"], ["id"], offset, n)
    counts = {r.colour: r["count"] for r in sl.groupBy("colour").count().collect()}
    m = min(counts.get(0, 0), counts.get(1, 0))
    return sl.where(F.col("position") <= offset + m).select(
        F.col("id").alias("contact_id"), "colour", "position")


def red_blue_distances(spark: SparkSession, data_dir: str, n: int = 1500) -> DataFrame:
    """Distance of every married-single pair among the first n of each colour.

    The output has one row per pair by definition, n x n at most; the
    single side is bounded by ``n`` and broadcast.
    """
    if n > MAX_PAIR_SLICE:
        raise ValueError(f"n = {n} would emit more than {MAX_PAIR_SLICE ** 2} pairs")
    pts = slice_per_group(contact_points(spark, data_dir), ["colour"], ["id"], 0, n)
    return cl.pair_distances(pts.where(F.col("colour") == 1), pts.where(F.col("colour") == 0),
                             broadcast_limit=MAX_PAIR_SLICE)


def red_blue_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-to-one married-single pairs of least total distance within blocks."""
    pairs = cl.match_pairs(_fair_points(spark, data_dir))
    return pairs.select("red_id", "blue_id", F.col("cost").alias("distance"))


def fairlet_decomposition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Matched pairs with their midpoints."""
    f = cl.fairlets(_fair_points(spark, data_dir))
    return f.select("red_id", "blue_id", "distance",
                    *[F.col("midpoint")[i].alias(f"mid_{n}") for i, n in enumerate(FEATURES)])


def kmeanspp_seeding(spark: SparkSession, data_dir: str, k: int = K, seed: int = 42) -> DataFrame:
    """k initial centres drawn by k-means++ from the coloured points."""
    pts = cut_lineage(contact_points(spark, data_dir))
    chosen = cl.seed_centres(pts, k, seed)
    ids = spark.createDataFrame([(i, int(pid)) for i, (pid, _) in enumerate(chosen)],
                                "centre int, contact_id long")
    return ids.join(pts.select(F.col("id").alias("contact_id"), "features"), "contact_id") \
              .select("centre", "contact_id",
                      *[F.col("features")[i].alias(f) for i, f in enumerate(FEATURES)])


def _output(members: DataFrame, centres) -> DataFrame:
    cs = cl.centres_literal(centres)
    centre = F.element_at(cs, F.col("cluster") + 1)
    return members.select(
        F.col("id").alias("contact_id"), "colour", "partner_id", "cluster",
        *[F.element_at(centre, i + 1).alias(n) for i, n in enumerate(CENTRE_COLS)],
        F.sqrt(cl.sq_dist(F.col("features"), centre)).alias("distance"))


def fairlet_kmeans(spark: SparkSession, data_dir: str, k: int = K) -> DataFrame:
    """Centres seeded on fairlet midpoints; members follow their midpoint."""
    members, centres = cl.fairlet_kmeans(_fair_points(spark, data_dir), k)
    return _output(members, centres)


def fair_assignment(spark: SparkSession, data_dir: str, k: int = K) -> DataFrame:
    """Given k-means++ centres, pairs at least joint cost, each pair sent to
    its best centre."""
    pts = _fair_points(spark, data_dir)
    centres = [c for _, c in cl.seed_centres(pts, k)]
    return _output(cl.fair_assign(pts, centres), centres)


def fair_kmeans(points: DataFrame, k: int = K) -> tuple[DataFrame, list]:
    """Fairlet k-means for the centres, then the fair assignment to them."""
    _, centres = cl.fairlet_kmeans(points, k)
    return _output(cl.fair_assign(points, centres), centres), centres


def fair_kmeans_contacts(spark: SparkSession, data_dir: str, k: int = K,
                         out: str | None = None) -> DataFrame:
    """Fair k-means: equal married and single counts in every cluster.

    Assignments, centres and a report of cost and balance are written under
    ``out``, by default a new scratch folder.
    """
    out = out or scratch_path(spark, "fair_kmeans_contacts")
    result, centres = fair_kmeans(_fair_points(spark, data_dir), k)
    result = written(result, f"{out}/assignments")
    spark.createDataFrame([(i, *c) for i, c in enumerate(centres)],
                          "cluster int, age double, balance double, duration double") \
         .write.parquet(f"{out}/centres")
    report = cl.fair_report(result.withColumn("features", F.lit(None)), k)
    spark.createDataFrame([report]).write.json(f"{out}/report")
    return result


def _coreset_centres(points: DataFrame, k: int, size: int) -> list:
    core = cl.build_coreset(points, size, by="colour").rows
    core = cut_lineage(core)
    return cl.weighted_fair_centres(core.where(F.col("colour") == 1),
                                    core.where(F.col("colour") == 0), k)


def fair_coreset_kmeans(spark: SparkSession, data_dir: str, k: int = K,
                        size: int = 100) -> DataFrame:
    """Fair k-means whose centres come from one weighted summary per colour,
    then applied to every kept point by the fair assignment."""
    pts = _fair_points(spark, data_dir)
    centres = _coreset_centres(pts, k, size)
    return _output(cl.fair_assign(pts, centres), centres)


def contact_coreset(spark: SparkSession, data_dir: str, size: int = 100) -> DataFrame:
    """At most ``size`` weighted representatives per marital group."""
    core = cl.build_coreset(contact_points(spark, data_dir), size, by="colour")
    return core.rows.select("colour", "rep_id", "weight",
                            *[F.col("features")[i].alias(f) for i, f in enumerate(FEATURES)])


def coreset_membership(spark: SparkSession, data_dir: str, size: int = 100) -> DataFrame:
    """Each contact's representative in the per-group summary."""
    pts = contact_points(spark, data_dir)
    core = cl.build_coreset(pts, size, by="colour")
    return cl.coreset_membership(pts, core).select(F.col("id").alias("contact_id"), "colour",
                                                   "rep_id")


def coreset_expansion(spark: SparkSession, data_dir: str, size: int = 100) -> DataFrame:
    """Summary points repeated as often as their whole weight."""
    core = cl.build_coreset(contact_points(spark, data_dir), size, by="colour")
    return cl.expand_weights(core.rows).select(
        "colour", "rep_id", *[F.col("features")[i].alias(f) for i, f in enumerate(FEATURES)])


def _kmeans_output(assigned: DataFrame, centres) -> DataFrame:
    return cl.with_centre(assigned, centres, CENTRE_COLS).select(
        F.col("id").alias("contact_id"), "cluster", *CENTRE_COLS, "distance")


def contact_kmeans(spark: SparkSession, data_dir: str, k: int = K, rounds: int = 20,
                   seed: int = 42) -> DataFrame:
    """Plain k-means over all contacts: k-means++ seeds, then Lloyd rounds."""
    pts = cut_lineage(contact_points(spark, data_dir, coloured=False))
    seeds = [c for _, c in cl.seed_centres(pts, k, seed)]
    centres, _, _ = cl.lloyd(pts, seeds, rounds)
    return _kmeans_output(cl.assign_nearest(pts, centres), centres)


def coreset_kmeans(spark: SparkSession, data_dir: str, k: int = K, size: int = 50,
                   rounds: int = 20, seed: int = 42) -> DataFrame:
    """k-means fitted on a weighted summary, then used to label every contact."""
    pts = contact_points(spark, data_dir, coloured=False)
    core = cut_lineage(cl.build_coreset(pts, size).rows.withColumnRenamed("rep_id", "id"))
    seeds = [c for _, c in cl.seed_centres(core, k, seed, weight="weight")]
    centres, _, _ = cl.lloyd(core, seeds, rounds, weight="weight")
    return _kmeans_output(cl.assign_nearest(pts, centres), centres)


# Contacts per colour and number of clusters of each run: first by size, then by k.
SWEEP = (*((n, 5) for n in range(300, 1501, 300)), *((300, k) for k in range(2, 15)))
# Costs of the sweep that are computed at the same time.
SWEEP_THREADS = 12


def coreset_quality_sweep(spark: SparkSession, data_dir: str, skip: int = 2000, out: str | None = None,
                          runs: Sequence[tuple[int, int]] = SWEEP) -> DataFrame:
    """Fair k-means cost on the full points against cost through per-colour
    summaries, for each (contacts per colour, k) of ``runs``. The first
    ``skip`` contacts of each colour are left out; a run without contacts
    costs nothing and has no ratio."""
    base = cut_lineage(contact_points(spark, data_dir))
    ship_package(spark)

    def points(n):
        found = cut_lineage(equal_colours(slice_per_group(base, ["colour"], ["id"], skip, n).drop("position")))
        return found, found.count()

    def full_cost(pts, k):
        return fair_kmeans(pts, k)[0].agg(F.sum("distance")).first()[0]

    def coreset_cost(pts, k):
        centres = _coreset_centres(pts, k, 100)
        return _output(cl.fair_assign(pts, centres), centres).agg(F.sum("distance")).first()[0]

    # A run is many short jobs on few points, so runs share the cluster.
    with ThreadPoolExecutor(SWEEP_THREADS) as pool:
        sizes = sorted({n for n, _ in runs})
        slices = dict(zip(sizes, pool.map(points, sizes)))
        costs = [[pool.submit(cost, slices[n][0], k) for cost in (full_cost, coreset_cost)] if slices[n][1] else None
                 for n, k in runs]
        rows = []
        for (n, k), found in zip(runs, costs):
            full, core = (float(f.result()) for f in found) if found else (0.0, 0.0)
            rows.append((n, k, slices[n][1], full, core, core / full if full else None))
    result = spark.createDataFrame(rows, "n_per_colour int, k int, points long, full_cost double, "
                                         "coreset_cost double, ratio double")
    return written(result.coalesce(1), out or scratch_path(spark, "coreset_quality_sweep"))


_POINTS = """
WITH p AS (SELECT contact_id, CASE WHEN marital = 'married' THEN 1 ELSE 0 END AS colour,
                  age::DOUBLE AS a, balance::DOUBLE AS b, duration::DOUBLE AS d
           FROM bank_contacts WHERE marital IN ('married', 'single') AND age IS NOT NULL),
c AS (SELECT row_number() OVER (ORDER BY contact_id) - 1 AS ci, a AS ca, b AS cb, d AS cd
      FROM p ORDER BY contact_id LIMIT 5),
dd AS (SELECT p.*, c.ci, c.ca, c.cb, c.cd,
              (a - ca) ^ 2 + (b - cb) ^ 2 + (d - cd) ^ 2 AS d2 FROM p, c),
asg AS (SELECT * FROM dd QUALIFY row_number() OVER (PARTITION BY contact_id ORDER BY d2, ci) = 1)
"""

NEAREST_CENTRE_SQL = _POINTS + "SELECT contact_id, ci::INTEGER AS cluster, sqrt(d2) AS distance FROM asg"

CLUSTERING_COST_SQL = _POINTS + """
SELECT count(*)::BIGINT AS points, coalesce(sum(sqrt(d2)), 0) AS cost, coalesce(sum(d2), 0) AS squared_cost
FROM asg
"""

CLUSTER_BALANCE_SQL = _POINTS + """
SELECT r.i::INTEGER AS cluster, count(a.contact_id) FILTER (WHERE a.colour = 1)::BIGINT AS married,
       count(a.contact_id) FILTER (WHERE a.colour = 0)::BIGINT AS single,
       CASE WHEN count(a.contact_id) FILTER (WHERE a.colour = 1) = 0
              OR count(a.contact_id) FILTER (WHERE a.colour = 0) = 0 THEN 0.0
            ELSE least(count(a.contact_id) FILTER (WHERE a.colour = 1)
                       / count(a.contact_id) FILTER (WHERE a.colour = 0),
                       count(a.contact_id) FILTER (WHERE a.colour = 0)
                       / count(a.contact_id) FILTER (WHERE a.colour = 1)) END AS balance
FROM range(5) r(i) LEFT JOIN asg a ON a.ci = r.i GROUP BY r.i
"""

CLUSTER_CENTRE_UPDATE_SQL = _POINTS + """
SELECT c.ci::INTEGER AS cluster, count(a.contact_id)::BIGINT AS points,
       coalesce(avg(a.a), any_value(c.ca)) AS age, coalesce(avg(a.b), any_value(c.cb)) AS balance,
       coalesce(avg(a.d), any_value(c.cd)) AS duration
FROM c LEFT JOIN asg a ON a.ci = c.ci GROUP BY c.ci
"""

EQUAL_COLOUR_SLICE_SQL = """
WITH p AS (SELECT contact_id, CASE WHEN marital = 'married' THEN 1 ELSE 0 END AS colour
           FROM bank_contacts WHERE marital IN ('married', 'single') AND age IS NOT NULL),
q AS (SELECT *, row_number() OVER (PARTITION BY colour ORDER BY contact_id) AS position FROM p),
s AS (SELECT * FROM q WHERE position > 2000 AND position <= 3500),
m AS (SELECT least(count(*) FILTER (WHERE colour = 0), count(*) FILTER (WHERE colour = 1)) AS m FROM s)
SELECT contact_id, colour, position::BIGINT AS position FROM s, m WHERE position <= 2000 + m.m
"""

RED_BLUE_DISTANCES_SQL = """
WITH p AS (SELECT contact_id, CASE WHEN marital = 'married' THEN 1 ELSE 0 END AS colour,
                  age::DOUBLE AS a, balance::DOUBLE AS b, duration::DOUBLE AS d
           FROM bank_contacts WHERE marital IN ('married', 'single') AND age IS NOT NULL),
q AS (SELECT * FROM p QUALIFY row_number() OVER (PARTITION BY colour ORDER BY contact_id) <= 1500)
SELECT r.contact_id AS red_id, b.contact_id AS blue_id,
       sqrt((r.a - b.a) ^ 2 + (r.b - b.b) ^ 2 + (r.d - b.d) ^ 2) AS distance
FROM q r JOIN q b ON r.colour = 1 AND b.colour = 0
"""
