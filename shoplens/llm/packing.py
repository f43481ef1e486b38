"""Packs tokenized documents into training sequences of one length.

Documents become segments; one longer than a sequence is cut into full
sequences and a rest.  Within a block of documents the segments are packed by
best-fit decreasing: from the longest on, each goes where the least room
remains.  A segment tree over the amounts of free room finds that place.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from shoplens.batches import prepare_python, small_steps
from shoplens.llm.bpe import built
from shoplens.llm.rows import table, texts
from shoplens.llm.tokens import RankEncoder, rank_file
from shoplens.session import new_run_dir

SEQUENCE_LENGTH = 2048
BLOCK_TOKENS = 2_000_000
PACKED = (
    "doc_ids array<long>, doc_starts array<int>, cumulative_lengths array<int>, n_tokens int, "
    "token_ids binary, positions binary"
)


class RoomTree:
    """Sequences by free room; finds the fullest one that still has enough."""

    def __init__(self, length: int):
        self._leaves = 1 << length.bit_length()
        self._open = [0] * (2 * self._leaves)
        self._by_room: list[list[int]] = [[] for _ in range(length + 1)]

    def _count(self, room: int, change: int) -> None:
        at = room + self._leaves
        while at:
            self._open[at] += change
            at >>= 1

    def put(self, sequence: int, room: int) -> None:
        self._by_room[room].append(sequence)
        self._count(room, 1)

    def take(self, needed: int) -> tuple[int, int] | None:
        """The sequence with the least room of at least ``needed``, and that room."""
        at = needed + self._leaves
        if not self._open[at]:
            # Up to the first parent with something open to the right, then down its left edge.
            while at > 1 and (at & 1 or not self._open[at + 1]):
                at >>= 1
            if at <= 1:
                return None
            at += 1
            while at < self._leaves:
                at = 2 * at if self._open[2 * at] else 2 * at + 1
        room = at - self._leaves
        self._count(room, -1)
        return self._by_room[room].pop(), room


def best_fit(sizes: list[int], length: int) -> list[list[int]]:
    """The segments' numbers by sequence, for sizes of up to ``length``."""
    tree, packed = RoomTree(length), []
    for i in sorted(range(len(sizes)), key=lambda i: (-sizes[i], i)):
        found = tree.take(sizes[i])
        if found is None:
            found = len(packed), length
            packed.append([])
        packed[found[0]].append(i)
        tree.put(found[0], found[1] - sizes[i])
    return packed


def pack_block(ids: list, tokens: list[np.ndarray], length: int, padding: int) -> pa.RecordBatch:
    """The packed sequences of some documents, one row each."""
    segments = [(d, at) for d, t in enumerate(tokens) for at in range(0, max(len(t), 1), length)]
    sizes = [min(length, len(tokens[d]) - at) for d, at in segments]
    packed = best_fit(sizes, length)
    matrix = np.full((len(packed), length), padding, dtype=np.int32)
    positions = np.zeros((len(packed), length), dtype=np.int32)
    ends = []
    for row, members in enumerate(packed):
        end = [0]
        for i in members:
            (d, at), size = segments[i], sizes[i]
            matrix[row, end[-1] : end[-1] + size] = tokens[d][at : at + size]
            positions[row, end[-1] : end[-1] + size] = np.arange(size)
            end.append(end[-1] + size)
        ends.append(end)
    return pa.RecordBatch.from_arrays(
        [
            pa.array([[ids[segments[i][0]] for i in m] for m in packed], type=pa.list_(pa.int64())),
            pa.array([[segments[i][1] for i in m] for m in packed], type=pa.list_(pa.int32())),
            pa.array(ends, type=pa.list_(pa.int32())),
            pa.array([e[-1] for e in ends], type=pa.int32()),
            pa.array([row.tobytes() for row in matrix], type=pa.binary()),
            pa.array([row.tobytes() for row in positions], type=pa.binary()),
        ],
        names=[field.split()[0] for field in PACKED.split(", ")],
    )


def pack_documents(
    docs: DataFrame, ranks, length: int = SEQUENCE_LENGTH, block_tokens: int = BLOCK_TOKENS, padding: int = 0
) -> DataFrame:
    """Training sequences of ``length`` tokens from every whole text, one row each.

    ``token_ids`` and ``positions`` hold 32-bit little-endian integers; stacked,
    the rows form the id matrix.  Positions start again at 0 with each segment
    and ``cumulative_lengths`` has the segments' borders.  Segment i comes from
    document ``doc_ids[i]``, from its token ``doc_starts[i]`` on.  The part
    after ``n_tokens`` is padding.  A document without tokens (NULL or empty
    text) has one segment of length zero.  Documents are packed where they are
    read, in blocks of about ``block_tokens``, so nothing is shuffled.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = built(RankEncoder, ranks)
        ids, tokens, size = [], [], 0
        for batch in small_steps(batches):
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), texts(batch), strict=True):
                ids.append(doc_id)
                tokens.append(np.frombuffer(encoder.encode_plain(text), dtype=np.int32))
                size += len(tokens[-1])
                if size >= block_tokens:
                    yield pack_block(ids, tokens, length, padding)
                    ids, tokens, size = [], [], 0
        if ids:
            yield pack_block(ids, tokens, length, padding)

    prepare_python(docs.sparkSession)
    return docs.select("doc_id", "text").mapInArrow(pack, PACKED)


def write_packed(packed: DataFrame, path: str) -> None:
    """Store packed sequences as Parquet; every part file is a slice of the matrix.

    Spark commits whole part files, so a repeated task leaves no rows twice.
    """
    packed.write.option("compression", "zstd").parquet(path)


def pack_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents of a data folder as packed training sequences, and return the stored rows."""
    path = new_run_dir(spark, "packed")
    write_packed(pack_documents(table(spark, data_dir, "documents"), rank_file(spark)), path)
    return spark.read.parquet(path)
