"""The weekly price index against a direct least-squares fit over all pairs, on random listings made up here."""

import random
from datetime import datetime, timedelta

import numpy as np

from shoplens.operators.price_index import price_index
from shoplens.schema import RECORD_SCHEMA

START = datetime(2026, 1, 5)
RUN = datetime(2026, 9, 1)


def test_index_equals_a_direct_fit(spark):
    r = random.Random(11)
    rows = []
    for i in range(300):
        # Listings a to f are seen in weeks 0 to 5 only and the others in weeks 8 to 11, so nothing connects the two.
        url = r.choice("abcdefxyz")
        week = r.randint(0, 5) if url < "x" else r.randint(8, 11)
        price = r.choice(["7.5", "8", "10.25", "12", "0", "-3", "cheap", None])
        rows.append((i, "shop", r.choice(["Pots", "pots"]), "t", price, None, None, url, None, START + timedelta(weeks=week, hours=r.randint(0, 167))))
    rows += [(900, "s", None, "t", "5", None, None, "a", None, START), (901, "s", "pots", "t", "5", None, None, None, None, START)]
    frame = spark.createDataFrame(rows, RECORD_SCHEMA)
    latest = {}
    for i, _, category, _, price, _, _, url, _, at in rows:
        if category and url and price not in ("0", "-3", "cheap", None):
            latest[url, (at - START).days // 7] = max(latest.get((url, (at - START).days // 7), (at, -1, 0.0)), (at, i, float(price)))
    pairs = []
    for url in "abcdefxyz":
        weeks = sorted(w for u, w in latest if u == url)
        pairs += [(a, b, np.log(latest[url, b][2] / latest[url, a][2])) for a, b in zip(weeks, weeks[1:], strict=False)]
    weeks = sorted({w for a, b, _ in pairs for w in (a, b)})
    matrix = np.zeros((len(pairs), 12))
    for n, (a, b, _) in enumerate(pairs):
        matrix[n, a], matrix[n, b] = -1, 1
    levels = np.linalg.lstsq(matrix, np.array([p[2] for p in pairs]), rcond=None)[0]
    base = {w: min(v for v in weeks if (v < 6) == (w < 6)) for w in weeks}

    def monday(week):
        return (START + timedelta(weeks=week)).date()

    found = {row.week: row for row in price_index(frame, frame.limit(0), RUN).collect()}
    assert set(found) == {monday(w) for w in weeks}
    for w in weeks:
        row = found[monday(w)]
        assert (row.category, row.base_week, row.pairs) == ("pots", monday(base[w]), sum(b == w for _, b, _ in pairs))
        assert np.isclose(row.price_index, 100 * np.exp(levels[w] - levels[base[w]]))
    assert price_index(frame.limit(0), frame.limit(0), RUN).count() == 0
