"""Finds benchmark texts in documents by spaced seeds.

A seed is a hash of some words of a short span; the others may differ.  Seeds
of every document position are looked up among those of the benchmark.  Around
each hit the two texts are laid side by side and compared word by word, so a
passage is found even if some of its words were replaced.  Benchmark texts too
short for that are looked up as a whole.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm.rows import row_key, table

# Which words of a span take part in its hash.  In any passage of 7 to 13 words
# that counts as common, at least one of these meets no replaced word.
MASKS = ("11111", "110111", "111011")
WINDOW = 13
MATCHES = 11
BROADCAST_SEEDS = 500_000


def words_of(text: Column) -> Column:
    """Lower-case runs of letters and digits."""
    return F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+"), "")


def _seeds(texts: DataFrame, masks: tuple[str, ...], lengths: list[int]) -> DataFrame:
    """``texts`` (with ``words``) once per position ``at`` and mask, with the hash ``seed``.

    ``lengths`` adds, for each of them, the hash of that many words in a row.
    A seed that would reach beyond the text is NULL.
    """
    at = F.col("at")
    hashes = [(len(m), F.xxhash64(F.lit(m), *[F.get("words", at + i) for i, c in enumerate(m) if c == "1"])) for m in masks]
    hashes += [(size, _whole_seed(F.slice("words", at + 1, F.lit(size)))) for size in lengths]
    n = len(hashes)
    steps = texts.where(F.size("words") > 0).withColumn("step", F.explode(F.sequence(F.lit(0), F.size("words") * n - 1)))
    placed = steps.withColumn("at", F.expr(f"step div {n}").cast("int"))
    seed = F.lit(None).cast("long")
    for i, (span, made) in enumerate(hashes):
        seed = F.when((F.col("step") % n == i) & (at + span <= F.size("words")), made).otherwise(seed)
    return placed.withColumn("seed", seed).drop("step")


def _whole_seed(words: Column) -> Column:
    return F.xxhash64(F.size(words), words)


def _overlaps(window: int, matches: int) -> Column:
    """Whether some window of the aligned texts has enough equal words in place."""
    same = F.transform(
        "item_words", lambda word, i: F.when(F.get("around", i + F.least("shift", F.lit(0))) == word, 1).otherwise(0)
    )
    width = F.least(F.lit(window), F.size("item_words"))
    starts = F.sequence(F.lit(1), F.size("item_words") - width + 1)
    enough = F.ceil(width * matches / window)
    return F.exists(starts, lambda a: F.aggregate(F.slice(same, a, width), F.lit(0), lambda x, y: x + y) >= enough)


def benchmark_overlaps(
    docs: DataFrame, benchmark: DataFrame, masks: tuple[str, ...] = MASKS, window: int = WINDOW, matches: int = MATCHES,
    broadcast_seeds: int = BROADCAST_SEEDS,
) -> DataFrame:
    """Pairs (``key``, ``item_id``) of documents and benchmark texts with a common passage.

    ``key`` is the row key of ``doc_id`` and ``text``.  They share a passage if
    ``matches`` of ``window`` words agree in place (of the whole item, in
    proportion, if it is shorter).  Items with fewer words than the longest
    mask are found where a document has them word for word.  The benchmark is broadcast in blocks of about
    ``broadcast_seeds`` seeds; the documents are read once for each block and
    never shuffled.
    """
    items = benchmark.select("item_id", words_of(F.col("text")).alias("item_words")).distinct()
    size, span = F.size("item_words"), max(map(len, masks))
    total, short = items.agg(F.sum(size), F.collect_set(F.when((size > 0) & (size < span), size))).first()
    total = total or 0
    blocks = total * len(masks) // broadcast_seeds + 1
    read = docs.select(row_key("doc_id", "text").alias("key"), words_of(F.col("text")).alias("words"))
    placed = _seeds(read, masks, sorted(short))
    found = []
    for block in range(blocks):
        part = items.where(F.pmod(F.xxhash64("item_id", "item_words"), F.lit(blocks)) == block)
        part = part.withColumn("item", F.xxhash64("item_id", "item_words"))
        texts = part.select("item", F.col("item_words").alias("words"))
        whole = texts.where(F.size("words") < span).select("*", F.lit(0).alias("at"), _whole_seed(F.col("words")).alias("seed"))
        seeds = _seeds(texts.where(F.size("words") >= span), masks, []).union(whole)
        seeds = seeds.select("seed", "item", F.col("at").alias("item_at"), F.size("words").alias("item_size")).distinct()
        hits = placed.join(F.broadcast(seeds), "seed").withColumn("shift", F.col("at") - F.col("item_at"))
        around = F.slice("words", F.greatest("shift", F.lit(0)) + 1, F.col("item_size"))
        hits = hits.select("key", "item", "shift", around.alias("around"))
        found.append(hits.join(F.broadcast(part), "item").where(_overlaps(window, matches)).select("key", "item_id"))
    return reduce(DataFrame.union, found).distinct()


def decontaminate(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without the rows that hold a passage of the benchmark.

    All columns and repeated rows stay as they are; NULL and short texts hold
    no passage.
    """
    leaked = benchmark_overlaps(docs, benchmark).select("key").distinct()
    return docs.join(leaked, row_key("doc_id", "text") == leaked["key"], "left_anti")


def leaked_items(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Per row of ``docs``: ``doc_id``, ``contaminated`` and the ``item_ids`` found in it, in order."""
    pairs = benchmark_overlaps(docs, benchmark)
    # NULL item ids don't appear in the list, but still count as contamination.
    by_row = pairs.groupBy("key").agg(F.sort_array(F.collect_set("item_id")).alias("item_ids"))
    rows = docs.select("doc_id", row_key("doc_id", "text").alias("key")).join(by_row, "key", "left")
    none = F.array().cast("array<long>")
    return rows.select(
        "doc_id", F.col("item_ids").isNotNull().alias("contaminated"), F.coalesce("item_ids", none).alias("item_ids")
    )


def find_benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents of a data folder hold passages of its benchmark."""
    return leaked_items(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))
