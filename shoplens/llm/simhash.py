"""Near-duplicate documents by SimHash, joined on a grid of bit counts.

A fingerprint is split into two-bit segments; the numbers of set bits in them
are its coordinates.  The Manhattan distance of two such points never exceeds
the number of differing bits.  So of two fingerprints at ``most_bits`` or less,
one half of the coordinates lies within half that distance, and there both
points touch a common grid cell one step away.  Pairs that meet in a cell are
then compared exactly.
"""

from __future__ import annotations

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm.components import smallest_reachable
from shoplens.llm.rows import add_columns, row_key, table, texts
from shoplens.session import cut_lineage

WORDS_PER_SHINGLE = 4
MOST_BITS = 4
SEED = 42
# Shingles whose bits are added up at once.
SUMMED = 2**16
# Cells with more points than this are searched through common neighbours instead of pairs.
PAIRED_POINTS = 4096
# The lower bit of each segment in one half.
LOW_BITS = 0x5555_5555


def fingerprint(text: str, words_per_shingle: int = WORDS_PER_SHINGLE) -> int:
    """The 64-bit fingerprint, as a signed integer; 0 for a text without words."""
    words = text.encode("utf-8").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words])
    last = ends[words_per_shingle - 1 :] - 1 if len(words) >= words_per_shingle else ends[-1:] - 1
    starts = np.concatenate([[0], ends])[: len(last)]
    digest = xxhash.xxh64_intdigest
    total = np.zeros(64, dtype=np.int64)
    for at in range(0, len(last), SUMMED):
        ranges = zip(starts[at : at + SUMMED].tolist(), last[at : at + SUMMED].tolist(), strict=True)
        hashes = np.array([digest(joined[a:b], SEED) for a, b in ranges], dtype=">u8")
        total += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * total > len(last)).view(">i8")[0])


def add_fingerprints(
    docs: DataFrame, words_per_shingle: int = WORDS_PER_SHINGLE, keep: list[str] | None = None
) -> DataFrame:
    """``docs`` with ``bits``, the fingerprint of each whole text (NULL: as a text without words)."""

    def make(batch):
        return [[fingerprint(t, words_per_shingle) for t in texts(batch)]]

    return add_columns(docs, make, "bits long", keep)


def _cells(points: DataFrame) -> DataFrame:
    """Grid cells of each fingerprint: its own in both halves, and those one step away.

    ``moved`` tells the segment stepped along (-1: none) and ``up`` the direction.
    """


    def counts(shift: int) -> Column:
        half = F.shiftrightunsigned("bits", shift)
        return half.bitwiseAND(F.lit(LOW_BITS)) + F.shiftrightunsigned(half, 1).bitwiseAND(F.lit(LOW_BITS))

    halves = F.array(counts(0), counts(32))
    stepped = points.select("bits", F.posexplode(halves).alias("half", "sums"))
    stepped = stepped.select("bits", "half", "sums", F.explode(F.sequence(F.lit(-1), F.lit(31))).alias("step"))
    moved = F.when(F.col("step") < 0, -1).otherwise(F.shiftright("step", 1))
    stepped = stepped.select("bits", "half", "sums", moved.alias("moved"), (F.col("step") % 2 == 1).alias("up"))
    count = F.expr("shiftright(sums, 2 * greatest(moved, 0)) & 3")
    unit = F.expr("shiftleft(1L, 2 * greatest(moved, 0))")
    inside = (F.col("moved") < 0) | F.when(F.col("up"), count < 2).otherwise(count > 0)
    cell = F.col("sums") + F.when(F.col("moved") < 0, F.lit(0)).when(F.col("up"), unit).otherwise(-unit)
    cell = cell + F.col("half") * F.lit(2**40)
    return stepped.where(inside).select("bits", cell.alias("cell"), F.col("moved").cast("byte").alias("moved"), "up")


def _differing(a: Column, b: Column) -> Column:
    return F.bit_count(a.bitwiseXOR(b))


def _pairs_in_cells(cells: DataFrame, most_bits: int) -> DataFrame:
    """Close pairs that share a cell, each in one cell per half at most."""
    a, b = cells.alias("a"), cells.alias("b")
    x, y = F.col("a.moved"), F.col("b.moved")
    # The one cell where a pair counts: that of the smaller point if they are up to one step
    # apart, else the one reached by its step along the earlier segment.
    meets = (x < 0) | (x < y) | ((x == y) & (F.col("a.up") != F.col("b.up")))
    close = _differing(F.col("a.bits"), F.col("b.bits")) <= most_bits
    joined = a.join(b, (F.col("a.cell") == F.col("b.cell")) & (F.col("a.bits") < F.col("b.bits")) & meets & close)
    return joined.select(F.col("a.bits").alias("a"), F.col("b.bits").alias("b"))


def _links_by_neighbours(points: DataFrame, most_bits: int) -> DataFrame:
    """Links that join all close pairs of crowded points without listing the pairs.

    Two fingerprints up to ``most_bits`` apart have a common neighbour at half
    that distance.  All points around one neighbour are close to each other,
    so linking them to their smallest is enough.  The rows grow with the
    number of points, not its square.
    """
    near = points.select("bits", F.col("bits").alias("middle"), F.lit(64).alias("flipped"))
    reached = near
    for _ in range(most_bits // 2):
        near = near.where("flipped > 0").select("bits", "middle", F.explode(F.expr("sequence(0, flipped - 1)")).alias("flipped"))
        near = near.withColumn("middle", F.expr("middle ^ shiftleft(1L, flipped)"))
        reached = reached.union(near)
    smallest = reached.groupBy("middle").agg(F.min("bits").alias("a"), F.max("bits").alias("z")).where("a < z")
    return reached.join(smallest, "middle").where("a < bits").select("a", F.col("bits").alias("b")).distinct()


def close_links(points: DataFrame, most_bits: int = MOST_BITS, paired_points: int = PAIRED_POINTS) -> DataFrame:
    """Links (a, b) between distinct fingerprints ``bits`` that connect all pairs up to ``most_bits`` apart."""
    if most_bits not in (0, 2, 4):
        raise ValueError("most_bits must be 0, 2 or 4")
    cells = _cells(points)
    crowded = cut_lineage(cells.groupBy("cell").count().where(F.col("count") > paired_points).select("cell"))
    if crowded.isEmpty():
        return _pairs_in_cells(cells, most_bits)
    members = cells.join(crowded, "cell", "left_semi").select("bits").distinct()
    links = _links_by_neighbours(members, most_bits)
    return links.union(_pairs_in_cells(cells.join(crowded, "cell", "left_anti"), most_bits))


def group_fingerprints(marked: DataFrame, most_bits: int = MOST_BITS) -> DataFrame:
    """``marked`` (``doc_id``, ``bits``) with ``component_id``, the smallest id reachable over close fingerprints.

    Equal fingerprints are reduced to one point before any pairs are made.
    ``marked`` is read several times and should be a stored table.
    """
    first = cut_lineage(marked.groupBy("bits").agg(F.min("doc_id").alias("first_id")))
    roots = smallest_reachable(close_links(first.select("bits"), most_bits))
    rooted = first.join(roots.withColumnRenamed("node", "bits"), "bits", "left")
    rooted = rooted.select("bits", "first_id", F.coalesce("root", "bits").alias("root"))
    smallest = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    return marked.join(rooted.join(smallest, "root").select("bits", "component_id"), "bits")


def near_duplicates(
    docs: DataFrame, words_per_shingle: int = WORDS_PER_SHINGLE, most_bits: int = MOST_BITS
) -> DataFrame:
    """Per row of ``docs``: ``doc_id``, ``fingerprint`` in hexadecimal and ``component_id``.

    NULL, empty and blank texts share fingerprint zero and are linked like any
    others.  Repeated rows each return; a NULL id never names a component
    unless all its members lack one.
    """
    marked = cut_lineage(add_fingerprints(docs.select("doc_id", "text"), words_per_shingle, keep=["doc_id"]))
    grouped = group_fingerprints(marked, most_bits)
    return grouped.select("doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")


def keep_first_documents(
    docs: DataFrame, words_per_shingle: int = WORDS_PER_SHINGLE, most_bits: int = MOST_BITS
) -> DataFrame:
    """``docs`` with one row of each near-duplicate group: that with the smallest ``doc_id``, NULL last.

    Of repeated rows one stays.  All columns are returned as they are.
    """
    keyed = docs.select("doc_id", "text", row_key("doc_id", "text").alias("key"))
    order = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "key").alias("doc_id")
    marked = cut_lineage(add_fingerprints(keyed, words_per_shingle, keep=["doc_id", "key"]).select(order, "bits"))
    firsts = group_fingerprints(marked, most_bits).where("doc_id = component_id")
    firsts = cut_lineage(firsts.groupBy(F.col("doc_id.key").alias("first_key")).agg(F.count("*").alias("copies")))
    kept = docs.join(firsts, row_key("doc_id", "text") == firsts["first_key"])
    if not firsts.where("copies > 1").isEmpty():
        kept = kept.dropDuplicates(["first_key"])
    return kept.select(*[docs[c] for c in docs.columns])


def group_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of every document of a data folder."""
    return near_duplicates(table(spark, data_dir, "documents"))
