"""Display and serialisation helpers as native column expressions."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplens.functions.numeric import finite_or_null

# Shops whose result cards carry relative links, and the origin prefixed to them.
RELATIVE_LINK_ORIGINS = {
    "marketa": "https://www.marketa.example",
    "circuitdepot": "https://www.circuitdepot.example",
}

ISO_TIMESTAMP = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def absolute_url(source: Column | str, href: Column | str,
                 origins: Mapping[str, str] = RELATIVE_LINK_ORIGINS) -> Column:
    """Prefix the shop origin to links of shops that write relative links.

    The prefix is added unconditionally for those shops, even to an absolute
    link; other shops keep the link as written.  NULL stays NULL.
    """
    source, href = _col(source), _col(href)
    out = None
    for shop, origin in origins.items():
        branch = F.concat(F.lit(origin), href)
        out = F.when(source == shop, branch) if out is None else out.when(source == shop, branch)
    return href if out is None else out.otherwise(href)


def format_decimal(c: Column | str, places: int = 2) -> Column:
    """'1,234.50' style text with ``places`` decimals; NULL becomes ''."""
    return F.coalesce(F.format_number(_col(c), places), F.lit(""))


def escape_html(c: Column | str) -> Column:
    c = _col(c)
    for raw, entity in (("&", "&amp;"), ("<", "&lt;"), (">", "&gt;"), ('"', "&quot;")):
        c = F.replace(c, F.lit(raw), F.lit(entity))
    return c


def link_label(url: Column | str, max_len: int = 60) -> Column:
    """An HTML anchor for a URL, its label cut at ``max_len`` characters plus '...'."""
    url = _col(url)
    label = F.when(F.length(url) > max_len, F.concat(F.substring(url, 1, max_len), F.lit("..."))).otherwise(url)
    return F.concat(
        F.lit('<a href="'), escape_html(url),
        F.lit('" target="_blank" rel="noopener" class="url-link">'),
        escape_html(label), F.lit("</a>"),
    )


def json_safe(df: DataFrame) -> DataFrame:
    """Non-finite floating values become NULL so every JSON writer emits null."""
    cols = []
    for f in df.schema.fields:
        if isinstance(f.dataType, (T.DoubleType, T.FloatType)):
            cols.append(finite_or_null(F.col(f.name)).alias(f.name))
        else:
            cols.append(F.col(f.name))
    return df.select(*cols)


def row_json(df: DataFrame) -> Column:
    """One JSON object per row: every column a member, in table order, NULL as null."""
    safe = [
        finite_or_null(F.col(f.name)).alias(f.name)
        if isinstance(f.dataType, (T.DoubleType, T.FloatType)) else F.col(f.name)
        for f in df.schema.fields
    ]
    return F.to_json(F.struct(*safe), {"ignoreNullFields": "false", "timestampNTZFormat": ISO_TIMESTAMP,
                                       "timestampFormat": ISO_TIMESTAMP})


def rows_to_json(df: DataFrame, key: str = "id") -> DataFrame:
    return df.select(F.col(key), row_json(df).alias("json"))
