"""Runs of repeated words against a plain search for them."""

import random

import numpy as np

from shoplens.llm.runs import add_runs, runs_of, summarise_runs


def plain_runs(words: list) -> list[tuple]:
    """Rows (start, length, period), by trying every period."""
    found = {}
    for period in range(1, len(words) // 4 + 1):
        start = 0
        while start < len(words) - period:
            end = start
            while end < len(words) - period and words[end] == words[end + period]:
                end += 1
            if end - start + period >= max(6, 4 * period):
                found.setdefault((start, end + period), period)
            start = end + 1
    return sorted(((s, e - s, p) for (s, e), p in found.items()), key=lambda run: (run[0], run[2]))


def looping_words(r: random.Random) -> list[int]:
    words = []
    while r.random() < 0.8:
        unit = [r.randint(0, r.choice([1, 2, 5, 50])) for _ in range(r.randint(1, r.choice([3, 12, 40])))]
        words += (unit * r.randint(1, 7))[: r.randint(1, 200)]
    return words


def test_runs_equal_a_plain_search():
    r = random.Random(1)
    for _ in range(600):
        documents = [looping_words(r) for _ in range(r.randint(1, 5))]
        found = runs_of([np.array(d, dtype=np.int64) for d in documents])
        assert [[tuple(run) for run in rows.tolist()] for rows in found] == [plain_runs(d) for d in documents]


def test_long_texts_and_long_periods():
    unit = np.random.default_rng(2).integers(0, 9000, 20_000)
    looped, same = np.tile(unit, 5)[:90_000], np.zeros(200_000, dtype=np.int64)
    assert [rows.tolist() for rows in runs_of([looped, same])] == [[[0, 90_000, 20_000]], [[0, 200_000, 1]]]


def test_collapsed_texts_and_odd_rows(spark):
    rows = [
        (1, "say " + "na " * 9 + "stop", "x"), (1, "say " + "na " * 9 + "stop", "x"), (2, None, None), (3, "", None), (None, " \t\n", "x"),
        (4, "a b\na b\ta b  a b c", "x"), (5, "a b a b a b", "x"), (6, "é é é é é é é", "x"),
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string, Runs string")
    found = [(r.doc_id, [tuple(run) for run in r.runs], r.collapsed) for r in add_runs(docs).collect()]
    assert found[:5] == [(1, [(1, 9, 1)], "say na stop")] * 2 + [(2, [], ""), (3, [], ""), (None, [], "")]
    assert found[5:] == [(4, [(0, 8, 2)], "a b c"), (5, [], "a b a b a b"), (6, [], "é é é é é é é")]
    summary = summarise_runs(docs).where("doc_id = 4 or doc_id = 2").collect()
    assert [tuple(r)[:6] for r in summary] == [(2, 0, None, None, None, None), (4, 1, 0, 8, 2, 4000)]
    assert summarise_runs(docs.limit(0)).count() == 0
