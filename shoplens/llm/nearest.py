"""Exact search for the vectors with the highest inner product, by a file of approximations.

Each component is replaced by the number of the cell it lies in, one byte in
place of eight.  The cells alone bound every score from both sides.  So a scan
of the small file leaves few candidates for each query, and only their exact
vectors are read: the most promising ones first, then all others whose bound
still reaches the last place.  What is left out can't be among the results.

Equal vectors are one entry of the file, with as many of their ids as a result
can hold, and equal queries are answered once.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplens.llm.rows import TableFolder, table
from shoplens.session import ship_package

CELLS = 256
# Vectors and queries that are compared at once.
BLOCK_VECTORS, BLOCK_QUERIES = 8192, 256
BLOCK = "size int, entries binary, low binary, width binary, cells binary"
QUERIES = "size int, queries binary, vectors binary"


def integer_vectors(vectors: DataFrame, id_column: str, vector_column: str, scale: int) -> DataFrame:
    """``id`` and ``vector``, the components times ``scale``, rounded down.

    Vectors that are NULL or hold a NULL or non-finite component are left out,
    and so are NULL ids.
    """
    parts = F.col(vector_column)
    usable = F.forall(parts, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    whole = F.transform(parts, lambda x: F.floor(x.cast("double") * scale))
    return vectors.where(usable & F.col(id_column).isNotNull()).select(F.col(id_column).alias("id"), whole.alias("vector"))


def _batches(rows: Iterable[pa.RecordBatch], most: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Numbers and vectors (as a matrix) of up to ``most`` rows with vectors of one size."""
    waiting: dict[int, list] = {}
    for batch in rows:
        numbers, vectors = batch.column(0).to_numpy(), batch.column(1)
        sizes = np.diff(vectors.offsets.to_numpy())
        flat, starts = vectors.values.to_numpy(), vectors.offsets.to_numpy()
        for number, size, start in zip(numbers.tolist(), sizes.tolist(), starts.tolist()):
            held = waiting.setdefault(size, [])
            held.append((number, flat[start : start + size]))
            if len(held) == most:
                yield np.array([n for n, _ in held]), np.stack([v for _, v in held])
                held.clear()
    for held in filter(None, waiting.values()):
        yield np.array([n for n, _ in held]), np.stack([v for _, v in held])


def _approximate(rows: Iterable[pa.RecordBatch], most: int) -> Iterator[pa.RecordBatch]:
    """Blocks of cells for up to ``most`` vectors.  Each block has cells of its own, just wide enough for its vectors."""
    for numbers, vectors in _batches(rows, most):
        low = vectors.min(axis=0)
        width = (vectors.max(axis=0) - low) // CELLS + 1
        cells = ((vectors - low) // width).astype(np.uint8)
        parts = [[vectors.shape[1]], *([a.tobytes()] for a in (numbers, low, width, cells))]
        yield pa.RecordBatch.from_arrays([pa.array(parts[0], pa.int32()), *map(pa.array, parts[1:])], ["size", "entries", "low", "width", "cells"])


def _pack_queries(rows: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for numbers, vectors in _batches(rows, BLOCK_QUERIES):
        yield pa.RecordBatch.from_arrays(
            [pa.array([vectors.shape[1]], pa.int32()), pa.array([numbers.tobytes()]), pa.array([vectors.tobytes()])], ["size", "queries", "vectors"]
        )


def _candidates(pair: dict, wanted: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Queries, entries and highest possible scores of all that may be among the ``wanted`` best of a block."""
    size = pair["size"]
    entries, queries = np.frombuffer(pair["entries"], np.int64), np.frombuffer(pair["queries"], np.int64)
    low, width = (np.frombuffer(pair[c], np.int64).astype(float) for c in ("low", "width"))
    cells = np.frombuffer(pair["cells"], np.uint8).reshape(len(entries), size)
    vectors = np.frombuffer(pair["vectors"], np.int64).reshape(len(queries), size).astype(float)
    corner = (vectors * width) @ cells.T.astype(float) + (vectors @ low)[:, None]
    # How far the score can lie from that of a cell's lowest corner, with room for rounding.
    spread = vectors * (width - 1)
    room = 1e-12 * (np.abs(vectors) @ (np.abs(low) + width * CELLS)) + 1e-6
    least = corner + (np.minimum(spread, 0).sum(axis=1) - room)[:, None]
    most = corner + (np.maximum(spread, 0).sum(axis=1) + room)[:, None]
    last = max(0, len(entries) - wanted)
    query, entry = np.nonzero(most >= np.partition(least, last, axis=1)[:, last, None])
    return queries[query], entries[entry], most[query, entry]


def _with_scores(pairs: DataFrame, entries: DataFrame) -> DataFrame:
    """``query``, ``entry`` and exact ``score`` of each pair, read from the exact vectors."""
    query = entries.select(F.col("entry").alias("query"), F.col("vector").alias("asked"))
    both = pairs.join(entries.select("entry", "vector"), "entry").join(query, "query")
    products = F.zip_with("asked", "vector", lambda a, b: a * b)
    return both.select("query", "entry", F.aggregate(products, F.lit(0).cast("long"), lambda a, b: a + b).alias("score"))


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 5, block_vectors: int = BLOCK_VECTORS) -> DataFrame:
    """For each of the ``queries`` the ``k`` rows of ``vectors`` with the highest inner product, itself left out.

    Both have a whole number ``id`` and ``vector``, an array of whole numbers,
    and the queries are among the vectors.  Returns ``query_id``, ``rank`` from
    1, ``vec_id`` and ``score``; the smaller id wins a tie.  Vectors are
    compared with those of their own length.  Repeated rows count once; rows
    that share an id but not the vector are different ones.  Scores must fit
    64 bits.
    """
    spark, wanted = vectors.sparkSession, k + 1
    folder = TableFolder(spark, "nearest")
    ship_package(spark)
    place = F.row_number().over(Window.partitionBy("vector").orderBy("id"))
    some = vectors.select("id", "vector").distinct().withColumn("place", place).where(F.col("place") <= wanted)
    entries = some.groupBy("vector").agg(F.sort_array(F.collect_list("id")).alias("ids"))
    # Files of vectors are far smaller than their rows in memory, so Spark would take large tables for fit to broadcast.
    entries = folder.stored(entries.withColumn("entry", F.monotonically_increasing_id())).hint("merge")
    asked = folder.stored(queries.select("id", "vector").distinct().join(entries, "vector").select("id", "entry"))

    blocks = folder.stored(entries.select("entry", "vector").mapInArrow(partial(_approximate, most=block_vectors), BLOCK))
    packed = entries.join(asked.select("entry").distinct(), "entry").select("entry", "vector").mapInArrow(_pack_queries, QUERIES)
    # Every block of cells meets every block of queries.  The queries go to all lanes, the cells stay in one.
    lanes = int(spark.conf.get("spark.sql.shuffle.partitions"))
    laned = blocks.withColumn("lane", F.monotonically_increasing_id() % lanes)
    everywhere = folder.stored(packed).hint("merge").withColumn("lane", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(lanes - 1).cast("long"))))

    def scan(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for n in range(len(batch)):
                found = _candidates(batch.slice(n, 1).to_pylist()[0], wanted)
                yield pa.RecordBatch.from_arrays(list(map(pa.array, found)), ["query", "entry", "most"])

    met = laned.join(everywhere, ["size", "lane"]).drop("lane")
    candidates = met.mapInArrow(scan, "query long, entry long, most double")
    turn = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("most"), "entry"))
    candidates = folder.stored(candidates.withColumn("turn", turn))

    first = folder.stored(_with_scores(candidates.where(F.col("turn") <= 2 * wanted), entries))
    best = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score")))
    certain = first.withColumn("place", best).where(F.col("place") == wanted).select("query", F.col("score").alias("reached"))
    rest = candidates.where(F.col("turn") > 2 * wanted).join(certain, "query").where(F.col("most") >= F.col("reached"))
    scored = first.union(_with_scores(rest.select("query", "entry"), entries))

    each = scored.join(entries.select("entry", "ids"), "entry").select("query", "entry", "score", F.explode("ids").alias("vec_id"))
    order = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "vec_id", "entry"))
    top = each.withColumn("place", order).where(F.col("place") <= wanted)
    hits = top.groupBy("query").agg(F.sort_array(F.collect_list(F.struct("place", "vec_id", "score", "entry"))).alias("hits"))
    answered = asked.withColumnRenamed("entry", "query").join(hits, "query")
    others = F.filter("hits", lambda h: (h["vec_id"] != F.col("id")) | (h["entry"] != F.col("query")))
    ranked = answered.select(F.col("id").alias("query_id"), F.posexplode(F.slice(others, 1, k)).alias("at", "hit"))
    return ranked.select("query_id", (F.col("at") + 1).alias("rank"), "hit.vec_id", "hit.score")


def search_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five best matches of every fiftieth embedding of a data folder, among all others."""
    vectors = integer_vectors(table(spark, data_dir, "embeddings"), "vec_id", "embedding", scale=256)
    return nearest(vectors, vectors.where("id % 50 = 0"))
