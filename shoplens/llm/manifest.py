"""A Merkle manifest of a dataset: one digest for all rows, and for each row the proof that it belongs there.

The rows of each group are the leaves of a tree.  Every eight neighbours become
one node, level by level, until one is left; the groups' last nodes form a tree
of the same kind.  A proof lists, from the leaf to the root, the digests that
stand left and right of the node on the way.

Proofs are not built by walking up from each row.  Every inner node first knows
its siblings, and where its parent is.  Then nodes are joined with the node
they point to: they take over its siblings and point to where it points.  Each
round doubles the distance, so a tree of eight levels needs three.  The leaves,
seven eighths of all nodes, join last and only once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplens.llm.rows import TableFolder

ARITY = 8
NODE = ["tree", "level", "at"]
PATH = "array<struct<left:string,right:string>>"


def encoded(value: Column) -> Column:
    """A value as unambiguous text: its length in bytes, a colon, the value; ``-`` for NULL."""
    text = value.cast("string")
    return F.coalesce(F.concat(F.octet_length(text), F.lit(":"), text), F.lit("-"))


def row_digest(*values: Column) -> Column:
    """The digest of a row: SHA-256 over its encoded values, in hexadecimal."""
    return F.sha2(F.concat(*map(encoded, values)), 256)


def siblings_digest(proof: Column) -> Column:
    """One digest over all siblings of a proof."""
    return F.sha2(F.array_join(F.transform(proof, lambda s: F.concat(s["left"], s["right"])), ""), 256)


def root_from(digest: Column, proof: Column) -> Column:
    """The root that a row's ``digest`` leads to; it equals the manifest's if the row is the one that went in."""
    return F.aggregate(proof, digest, lambda node, s: F.sha2(F.concat(s["left"], node, s["right"]), 256))


def _numbered(rows: DataFrame, order: list[str], folder: TableFolder) -> DataFrame:
    """``rows`` with ``at``, their place (from 0) within their ``tree``, and ``n``, its number of rows.

    Rows are dealt out in ranges; a place is the row's place in its partition
    plus the rows before that.  So a tree may hold any share of all rows.
    """
    keys = ["group", *order, "entered"]
    entered = folder.stored(rows.withColumn("entered", F.monotonically_increasing_id()))
    dealt = entered.repartitionByRange(*keys).sortWithinPartitions(*keys).drop("entered")
    dealt = folder.stored(dealt.withColumn("row", F.monotonically_increasing_id()))
    part = F.shiftright("row", 33).alias("part")
    # A row for each partition and tree that meet: few, whatever the number of rows.
    parts = dealt.groupBy("tree", part).agg(F.min("row").alias("first"), F.count("*").alias("rows"))
    tree = Window.partitionBy("tree")
    before = F.sum("rows").over(tree.orderBy("part")) - F.col("rows")
    parts = parts.select("tree", "part", (before - F.col("first")).alias("shift"), F.sum("rows").over(tree).alias("n"))
    placed = dealt.withColumn("part", part).join(parts, ["tree", "part"])
    return placed.withColumn("at", F.col("row") + F.col("shift")).drop("part", "row", "shift")


def _parents(nodes: DataFrame, *members: str) -> DataFrame:
    """Every eight neighbours of a tree as one row: their ``digests`` in order, and ``members`` with the given columns."""
    run = F.sort_array(F.collect_list(F.struct("at", "digest", *members)))
    runs = nodes.groupBy("tree", "n", F.floor(F.col("at") / ARITY).alias("at")).agg(run.alias("members"))
    joined = F.array_join("members.digest", "")
    digest = F.when(F.col("n") == 1, joined).otherwise(F.sha2(joined, 256))
    above = F.ceil(F.col("n") / ARITY).alias("n")
    return runs.select("tree", above, "at", digest.alias("digest"), "members", (F.col("n") == 1).alias("alone"))


def _split_siblings(digests: Column, at: Column) -> Column:
    """What stands left and right of place ``at`` in a run of digests."""
    place = (at % ARITY).cast("int")
    left, right = F.slice(digests, F.lit(1), place), F.slice(digests, place + 2, F.lit(ARITY))
    return F.struct(F.array_join(left, "").alias("left"), F.array_join(right, "").alias("right"))


def _paths(levels: list[DataFrame], folder: TableFolder) -> DataFrame:
    """For each node of the lowest of the ``levels`` its ``path`` to the root of its tree, by pointer jumping."""
    nodes = None
    for level, upper in enumerate(levels[1:]):
        member = upper.select("tree", F.col("at").alias("up"), F.col("members.digest").alias("digests"), F.explode("members.at").alias("at"))
        path = F.array(_split_siblings(F.col("digests"), F.col("at"))).cast(PATH)
        above = member.select("tree", F.lit(level).alias("level"), "at", F.lit(level + 1).alias("up_level"), "up", path.alias("path"))
        nodes = above if nodes is None else nodes.union(above)
    if nodes is None:
        return levels[0].select("tree", "at", F.array().cast(PATH).alias("path"))
    nodes, distance = folder.stored(nodes), 1
    while distance < len(levels) - 1:
        # Only nodes at least that high up are pointed to.
        targets = nodes.where(F.col("level") >= distance).select(
            "tree", F.col("level").alias("up_level"), F.col("at").alias("up"),
            F.col("up_level").alias("next_level"), F.col("up").alias("next"), F.col("path").alias("more"),
        )
        jumped = nodes.join(targets, ["tree", "up_level", "up"], "left")
        path = F.when(F.col("more").isNull(), F.col("path")).otherwise(F.concat("path", "more"))
        distance *= 2
        nodes = folder.stored(jumped.select(
            *NODE, F.coalesce("next_level", "up_level").alias("up_level"), F.coalesce("next", "up").alias("up"), path.alias("path"),
        ))
    lowest = levels[0].select("tree", "at")
    reached = nodes.where("level = 0").select("tree", "at", "path")
    return lowest.join(reached, ["tree", "at"], "left").select("tree", "at", F.coalesce("path", F.array().cast(PATH)).alias("path"))


def _grown(leaves: DataFrame, members: list[str], folder: TableFolder) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The runs of leaves, the path from each run's node to the top of its tree, and each tree's top ``digest``."""
    runs = folder.stored(_parents(leaves, *members))
    levels = [runs.select("tree", "n", "at", "digest")]
    tops = levels[0].where("n = 1")
    while not (left := levels[-1].where("n > 1")).isEmpty():
        levels.append(folder.stored(_parents(left).drop("alone")))
        tops = tops.union(levels[-1].where("n = 1").select("tree", "n", "at", "digest"))
    return runs, _paths(levels, folder), tops.select("tree", "digest")


def _members(runs: DataFrame, paths: DataFrame) -> DataFrame:
    """Each leaf again, as ``member``, with its whole ``path``."""
    joined = runs.select("tree", "at", "alone", "members").join(paths, ["tree", "at"])
    each = joined.select("tree", "alone", "path", F.col("members.digest").alias("digests"), F.explode("members").alias("member"))
    own = F.array(_split_siblings(F.col("digests"), F.col("member.at"))).cast(PATH)
    return each.select("tree", "member", F.when(F.col("alone"), F.col("path")).otherwise(F.concat(own, "path")).alias("path"))


def build_manifest(rows: DataFrame, digest: str, group: str, order: str, carried: list[str] | None = None) -> DataFrame:
    """Per row its ``leaf``, the ``subroot`` of its group, the ``root`` of all rows and its ``proof``.

    ``digest`` names the column with a row's digest, ``group`` and ``order``
    those that place it; they and the ``carried`` columns are returned, too.
    Groups are ordered by value, NULL first, and so are the rows in a group;
    rows equal in ``order`` are ordered by digest.  The only row of a group is
    its subroot itself.  Without rows there is no root, and the result is empty.
    """
    folder = TableFolder(rows.sparkSession, "manifest")
    kept = F.struct(F.col(order).alias("order"), *(F.col(c).alias(f"c{i}") for i, c in enumerate(carried or [])))
    leaves = rows.select(
        encoded(F.col(group)).alias("tree"), F.col(group).alias("group"), F.col(order).alias("order"), F.col(digest).alias("digest"), kept.alias("kept")
    )
    numbered = _numbered(leaves, ["order", "digest"], folder)
    runs, paths, subroots = _grown(numbered, ["group", "kept"], folder)
    groups = runs.where("at = 0").select("tree", F.col("members")[0]["group"].alias("group"))
    tops = subroots.join(groups, "tree").select(F.lit("").alias("tree"), "group", "digest", F.col("tree").alias("subtree"))
    top_runs, top_paths, roots = _grown(_numbered(tops, ["digest"], folder), ["subtree"], folder)
    above = _members(top_runs, top_paths).join(roots, "tree").select(
        F.col("member.subtree").alias("tree"), F.col("member.digest").alias("subroot"), F.col("digest").alias("root"), F.col("path").alias("above")
    )
    member, above = F.col("member"), folder.stored(above)
    return _members(runs, paths).join(above, "tree").select(
        member["kept"]["order"].alias(order), member["group"].alias(group),
        *(member["kept"][f"c{i}"].alias(c) for i, c in enumerate(carried or [])),
        member["digest"].alias("leaf"), "subroot", "root", F.concat("path", "above").alias("proof"),
    )
