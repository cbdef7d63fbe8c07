"""Connected components of a link table."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from tessera.llm.texts import saved


def _to_smallest(edges: DataFrame, larger_only: bool) -> DataFrame:
    """Links every neighbour of a node to the smallest node around it.

    ``edges`` has each link as (u, v), u > v. With ``larger_only`` the
    neighbours above a node move, else those below it and the node itself.
    """
    both = edges.union(edges.select("v", "u")) if larger_only else edges
    smallest = both.groupBy("u").agg(F.min("v").alias("low"))
    if larger_only:
        smallest = smallest.select("u", F.least("u", "low").alias("low"))
        moved = both.join(smallest, "u").filter("v > u").select(F.col("v").alias("u"), F.col("low").alias("v"))
    else:
        moved = (edges.join(smallest, "u").select(F.col("v").alias("u"), F.col("low").alias("v"))
                 .union(smallest.select("u", "low")))
    return moved.filter("u > v").distinct()


def components(links: DataFrame) -> DataFrame:
    """(node, component) for every linked node; component is its smallest reachable node.

    ``links`` has two integer columns. Links are rewired towards the smallest
    neighbour until only stars are left, which takes about log(n) passes even
    for long chains. Neighbours are reduced by aggregates and joins, so no
    node's links are gathered in one task. Null and self links are ignored.
    """
    a, b = links.columns
    edges = saved(links.filter(f"{a} <> {b}")
                  .select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).distinct(), "links")
    seen = None
    while True:
        edges = saved(_to_smallest(_to_smallest(edges, True), False), "links")
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == seen:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).union(
                edges.select("v", "v").distinct())
        seen = state
