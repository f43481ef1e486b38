"""Finds stretches of words that repeat with a fixed period, four times or more.

A run is a stretch in which each word equals the one ``period`` words before,
where ``period`` is the smallest such number.  Texts are cut into blocks of 2,
4, 8, ... words.  A run holds at least one whole block of about its period's
length, with the block's next copy one period further on.  To find such copies,
a convolution gives the sum of squared differences between a block and every
place of the window after it; where it is zero, the block occurs again.  The
distance then seeds a run, which is extended word by word.

Sums are exact in the integers modulo a prime.  A sum that is a multiple of the
prime only looks like a copy, and the extension finds it too short.
"""

from __future__ import annotations

from functools import cache

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.llm.rows import add_columns, texts

COPIES = 4
SHORTEST = 6
# 2^16 + 1 is a prime with roots of unity of every order up to 2^16, and 3 generates them.
PRIME, GENERATOR = 2**16 + 1, 3
# Longer blocks are looked up by this many of their first words.
LONGEST_PROBE = 1024
# Words and matrix entries that a task works on at once; one longer text is still taken whole.
STEP_WORDS, STEP_ENTRIES = 2**18, 2**16


def _reduce(x: np.ndarray, out: np.ndarray) -> None:
    """Puts small numbers equal to ``x`` modulo the prime into ``out``, as 2^16 equals -1."""
    high = x >> 16
    x &= 0xFFFF
    np.subtract(x, high, out=out)


@cache
def _powers(order: int, inverse: bool) -> np.ndarray:
    root = pow(GENERATOR, (PRIME - 1) // order, PRIME)
    root = pow(root, -1, PRIME) if inverse else root
    powers = [1]
    for _ in range(order // 2 - 1):
        powers.append(powers[-1] * root % PRIME)
    return np.array(powers, dtype=np.int64)[:, None]


def _transform(columns: np.ndarray) -> None:
    """Number-theoretic transform of each column in its place; the results stand in bit-reversed order."""
    size, count = columns.shape
    while size > 1:
        pairs = columns.reshape(-1, 2, size // 2, count)
        low, high = pairs[:, 0], pairs[:, 1]
        difference = low - high
        low += high
        difference *= _powers(size, inverse=False)
        _reduce(difference, high)
        size //= 2


def _transform_back(columns: np.ndarray) -> None:
    """Undoes ``_transform``, up to the factor of the column's length."""
    length, count = columns.shape
    size = 2
    while size <= length:
        pairs = columns.reshape(-1, 2, size // 2, count)
        low, high = pairs[:, 0], pairs[:, 1]
        turned = high * _powers(size, inverse=True)
        _reduce(turned, turned)
        np.subtract(low, turned, out=high)
        low += turned
        size *= 2


def _copies(values: np.ndarray, squares: np.ndarray, starts: np.ndarray, first: int, last: int, probe: int):
    """Pairs (start, distance from ``first`` to ``last``) at which the ``probe`` words from start on seem to recur.

    ``squares`` has the running sums of squared ``values``; both reach beyond the last window.
    """
    windows = np.lib.stride_tricks.sliding_window_view(values, 2 * probe)
    at_once = max(1, STEP_ENTRIES // (2 * probe))
    factor = pow(2 * probe, -1, PRIME) * 2
    places, distances = [], []
    for chunk in (starts[i : i + at_once] for i in range(0, len(starts), at_once)):
        # A block stands reversed, so that the product of transforms gives sums over shifted places.
        blocks = np.zeros((2 * probe, len(chunk)), dtype=np.int64)
        blocks[(-np.arange(probe)) % (2 * probe)] = windows[chunk, :probe].T
        _transform(blocks)
        own = squares[chunk + probe] - squares[chunk]
        for nearest in range(first, last + 1, probe):
            steps = np.arange(nearest, min(nearest + probe, last + 1))
            sums = np.ascontiguousarray(windows[chunk + nearest].T)
            _transform(sums)
            sums *= blocks
            _reduce(sums, sums)
            _reduce(sums, sums)
            _transform_back(sums)
            sums = sums[: len(steps)]
            _reduce(sums, sums)
            there = chunk + steps[:, None]
            differences = own + squares[there + probe] - squares[there] - factor * sums
            step, block = np.nonzero(differences % PRIME == 0)
            places.append(chunk[block])
            distances.append(steps[step])
    return np.concatenate(places), np.concatenate(distances)


def _reach(words: np.ndarray, at: np.ndarray, distance: np.ndarray, way: int) -> np.ndarray:
    """How many words in a row, from ``at`` on (``way`` 1) or back (-1), equal the word ``distance`` further on."""
    reach, left = np.zeros(len(at), dtype=np.int64), np.arange(len(at))
    while len(left):
        width = int(np.clip(STEP_ENTRIES // len(left), 8, 4096))
        here = (at[left] + way * reach[left])[:, None] + way * np.arange(width)
        there = here + distance[left][:, None]
        inside = (here >= 0) & (there < len(words))
        differ = ~inside | (words[np.where(inside, here, 0)] != words[np.where(inside, there, 0)])
        ended = differ.any(axis=1)
        reach[left] += np.where(ended, differ.argmax(axis=1), width)
        left = left[~ended]
    return reach


def _extended(words: np.ndarray, at: np.ndarray, distance: np.ndarray, block: int) -> np.ndarray:
    """Rows (start, end, period) of all stretches with a period that the seeds lead to."""
    order = np.lexsort((at, distance))
    at, distance, found = at[order], distance[order], []
    while len(at):
        # Of neighbouring blocks with one distance, the first is extended; it mostly settles the others.
        head = np.ones(len(at), dtype=bool)
        head[1:] = (distance[1:] != distance[:-1]) | (at[1:] != at[:-1] + block)
        first, period = at[head], distance[head]
        end = first + _reach(words, first, period, 1)
        start = first - _reach(words, first - 1, period, -1)
        found.append(np.stack([start, end + period, period], axis=1))
        rest = ~head & (at >= end[np.cumsum(head) - 1])
        at, distance = at[rest], distance[rest]
    return np.concatenate(found) if found else np.zeros((0, 3), dtype=np.int64)


def _uncovered(runs: np.ndarray, at: np.ndarray, distance: np.ndarray, block: int) -> np.ndarray:
    """Which seeds don't lie inside a known run of a smaller period, whose multiples they would only repeat."""
    if not len(runs):
        return np.ones(len(at), dtype=bool)
    runs = runs[np.argsort(runs[:, 0])]
    furthest = np.concatenate([[-1], np.maximum.accumulate(runs[:, 1])])
    return furthest[np.searchsorted(runs[:, 0], at, side="right")] < at + block + distance


def runs_of(documents: list[np.ndarray]) -> list[np.ndarray]:
    """Per document (word numbers of 0 and more) the rows (start, length, period) of its runs, by start, then period."""
    sizes = np.array([len(d) for d in documents], dtype=np.int64)
    begins = np.concatenate([[0], np.cumsum(sizes + 1)])
    # After each document stands a number of its own, which no run can cross.
    words = np.concatenate([part for n, d in enumerate(documents) for part in (d, [-1 - n])])
    longest, block = int(sizes.max(initial=0)), 2
    runs = np.zeros((0, 3), dtype=np.int64)
    padded = np.zeros(len(words) + 4 * longest + 4 * LONGEST_PROBE, dtype=np.int64)
    padded[: len(words)] = words % PRIME
    squares = np.concatenate([[0], np.cumsum(padded * padded % PRIME)])
    while COPIES * (first := (2 * block + 1) // 3) <= longest:
        last = (4 * block + 1) // 3 - 1
        starts = np.arange(0, len(words), block)
        owner = np.searchsorted(begins, starts, side="right") - 1
        fits = (sizes[owner] >= max(SHORTEST, COPIES * first)) & (starts + block + first <= begins[owner] + sizes[owner])
        if fits.any():
            at, distance = _copies(padded, squares, starts[fits], first, last, min(block, LONGEST_PROBE))
            whole = at + distance + block <= (begins[1:] - 1)[np.searchsorted(begins, at, side="right") - 1]
            new = whole & _uncovered(runs, at, distance, block)
            found = _extended(words, at[new], distance[new], block)
            length = found[:, 1] - found[:, 0]
            runs = np.concatenate([runs, found[length >= np.maximum(SHORTEST, COPIES * found[:, 2])]])
        block *= 2
    # The same stretch also repeats at multiples of its period: the smallest counts.
    runs = runs[np.lexsort((runs[:, 2], runs[:, 1], runs[:, 0]))]
    again = np.zeros(len(runs), dtype=bool)
    again[1:] = (runs[1:, :2] == runs[:-1, :2]).all(axis=1)
    runs = runs[~again]
    runs = runs[np.lexsort((runs[:, 2], runs[:, 0]))]
    owner = np.searchsorted(begins, runs[:, 0], side="right") - 1
    rows = np.stack([runs[:, 0] - begins[owner], runs[:, 1] - runs[:, 0], runs[:, 2]], axis=1)
    return np.split(rows, np.searchsorted(owner, np.arange(1, len(documents))))


def _collapsed(words: list[bytes], runs: np.ndarray) -> str:
    kept = np.ones(len(words), dtype=bool)
    for start, length, period in runs.tolist():
        kept[start + period : start + length] = False
    return b" ".join(words if kept.all() else [words[i] for i in np.flatnonzero(kept)]).decode()


def _read_runs(batch) -> list[list]:
    """The runs and the collapsed text of each row, for groups of texts of bounded size."""
    runs, collapsed, waiting, numbers = [], [], [], {}

    def finish() -> None:
        found = runs_of([np.array(ids, dtype=np.int64) for _, ids in waiting])
        for (words, _), rows in zip(waiting, found, strict=True):
            runs.append([{"start": s, "length": n, "period": p} for s, n, p in rows.tolist()])
            collapsed.append(_collapsed(words, rows))
        waiting.clear()
        numbers.clear()

    size = 0
    for text in texts(batch):
        words = text.encode().split()
        if waiting and size + len(words) > STEP_WORDS:
            finish()
            size = 0
        waiting.append((words, [numbers.setdefault(w, len(numbers)) for w in words]))
        size += len(words)
    if waiting:
        finish()
    return [runs, collapsed]


def add_runs(docs: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """``docs`` with the ``runs`` of each ``text`` and the ``collapsed`` text, where each run shows its first period only.

    Words are what stands between spaces, tabs and line breaks.  A run has at
    least four periods and six words.  A NULL, empty or blank text has no runs
    and collapses to an empty one.  Each row is judged by itself, so repeated
    rows and NULL ids need no care; input columns called ``runs`` or
    ``collapsed`` are replaced, others stay, or those that ``keep`` names.
    """
    return add_columns(docs, _read_runs, "runs array<struct<start:long,length:long,period:long>>, collapsed string", keep)


def summarise_runs(docs: DataFrame) -> DataFrame:
    """Per document its number of runs, the longest one, and digests of all runs and of the collapsed text.

    Of equally long runs the first counts, then the one with the smaller
    period.  Without a run its four columns are NULL.
    """
    found = add_runs(docs.select("doc_id", "text"), keep=["doc_id"])
    order = F.transform("runs", lambda r: F.struct(-r["length"], r["start"], r["period"]))
    longest = F.array_min(order)
    listed = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    ranked = found.select("*", longest.alias("longest"), F.array_join(listed, "").alias("listed"))
    length, period = -F.col("longest.col1"), F.col("longest.period")
    return ranked.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), F.col("longest.start").alias("start"), length.alias("length"),
        period.alias("period"), F.floor(1000 * length / period).alias("exponent_milli"),
        F.sha2("listed", 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
