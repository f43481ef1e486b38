"""Connected components of a table of links, by repeated joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.session import cut_lineage


def smallest_reachable(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """For each linked ``node`` the smallest node its links lead to, as ``root``.

    Every round points each node to its smallest neighbour, follows the
    pointers once more, and replaces the links by those between what they
    point to.  Few links are left after the first rounds.  The smallest node of
    a component is never replaced, so it remains at the end.  Links and
    pointers are written to the checkpoint folder; a node with very many links
    is only ever aggregated, never gathered.
    """
    left = cut_lineage(links.select(F.col(a).alias("a"), F.col(b).alias("b")).where("a <> b").distinct())
    roots = None
    while not left.isEmpty():
        ends = left.select(F.col("a").alias("node"), F.col("b").alias("near")).union(left.select("b", "a"))
        near = cut_lineage(ends.groupBy("node").agg(F.least("node", F.min("near")).alias("root")))
        above = near.select(F.col("node").alias("root"), F.col("root").alias("top"))
        step = cut_lineage(near.join(above, "root").select("node", F.col("top").alias("root")))
        to_a = step.select(F.col("node").alias("a"), F.col("root").alias("root_a"))
        to_b = step.select(F.col("node").alias("b"), F.col("root").alias("root_b"))
        left = cut_lineage(
            left.join(to_a, "a").join(to_b, "b").where("root_a <> root_b")
            .select(F.least("root_a", "root_b").alias("a"), F.greatest("root_a", "root_b").alias("b")).distinct()
        )
        if roots is None:
            roots = step
        else:
            onward = step.select(F.col("node").alias("root"), F.col("root").alias("next"))
            roots = cut_lineage(roots.join(onward, "root", "left").select("node", F.coalesce("next", "root").alias("root")))
    return left.select(F.col("a").alias("node"), F.col("b").alias("root")) if roots is None else roots
