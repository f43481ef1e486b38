"""Reference SQL (DuckDB dialect) stating what queries return, for tests.

Each ``<name>.sql`` file reads the tables as views of the same names
(``listing_records``, ``clean_store``, ``raw_store``, ``card_fields``,
``shop_catalog``, ``shop_pages``) and returns the rows the query of that name
must return.
"""

from __future__ import annotations

import os
from importlib import resources


def reference_queries() -> dict[str, str]:
    out = {}
    for entry in resources.files(__name__).iterdir():
        name = entry.name
        if name.endswith(".sql"):
            out[os.path.splitext(name)[0]] = entry.read_text(encoding="utf-8")
    return dict(sorted(out.items()))
