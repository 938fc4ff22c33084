"""Connected components of a large graph, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staffwise.llm.storage import saved


def _stars(edges: DataFrame, larger: bool) -> DataFrame:
    """Move each node's neighbours that are larger (or no larger) than it to the least of all."""
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    if not larger:
        both = both.where("b < a")
    least = both.groupBy("a").agg(F.min("b").alias("least")).select("a", F.least("a", "least").alias("least"))
    moved = both.where("b > a") if larger else both
    out = moved.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    if not larger:
        out = out.unionByName(least.select("a", F.col("least").alias("b")))
    return out.where("a <> b").distinct()


def components(edges: DataFrame) -> DataFrame:
    """``node, root`` for every node of ``a, b``; the root is the smallest node of its component.

    Every round is written to shared storage, so that lost executors cost one
    round and plans stay short.
    """
    current, before = edges.where("a <> b").select("a", "b").distinct(), None
    while True:
        current = saved(current, "edges")
        state = current.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            return current.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(current.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())
        before = state
        current = _stars(_stars(current, larger=True), larger=False)


def merged(groups: DataFrame | None, links: DataFrame) -> DataFrame:
    """``node, root`` of known ``groups`` after more ``links`` (``a, b``).

    Only the roots that the links connect are looked at, not the links that made
    the groups.
    """
    if groups is None:
        return saved(components(links), "groups")
    ends = links.select(F.posexplode(F.array("a", "b")).alias("end", "node"), F.struct("a", "b").alias("link"))
    known = ends.join(groups, "node", "left").select("link", "end", "node", F.coalesce("root", "node").alias("root"))
    between = known.groupBy("link").agg(F.min("root").alias("a"), F.max("root").alias("b"))
    moved = components(between).select(F.col("node").alias("root"), F.col("root").alias("to"))
    everyone = groups.unionByName(known.select("node", "root")).distinct()
    return saved(everyone.join(moved, "root", "left").select("node", F.coalesce("to", "root").alias("root")), "groups")
