"""``extract_listings``: listings of stored pages within a SQL statement.

    SELECT * FROM extract_listings(TABLE(SELECT * FROM shop_pages WHERE crawl_id = 7))

A table function has to return finished columns, so the rules of
``extract.type_cards`` and ``pages.page_state`` stand here once more, for single
texts.  Both ways give the same rows.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import SparkSession
from pyspark.sql.functions import arrow_udtf

from shoplens.batches import prepare_python, small_steps
from shoplens.functions.numeric import DECIMAL_PATTERN, INTEGER_PATTERN
from shoplens.functions.text import RELATIVE_LINK_ORIGINS
from shoplens.operators import extract
from shoplens.operators.markers import is_challenge

NAME = "extract_listings"
COLUMNS = "page_id bigint, card_pos int, title string, price double, rating double, review_count bigint, url string, img_url string"
TYPES = [pa.int64(), pa.int32(), pa.string(), pa.float64(), pa.float64(), pa.int64(), pa.string(), pa.string()]
# Characters that Unicode calls white space.
WHITE = "\t\n\v\f\r \x85\xa0\u1680\u2028\u2029\u202f\u205f\u3000" + "".join(map(chr, range(0x2000, 0x200B)))

Texts = dict[str, list[str]]


def _first(texts: list[str]) -> str | None:
    return next(iter(texts), None)


def _filled(texts: list[str]) -> str | None:
    return next(filter(None, texts), None)


def _decimal(text: str | None) -> float | None:
    return float(text) if text and re.match(DECIMAL_PATTERN, text) else None


def _digits(text: str | None) -> float | None:
    return None if text is None else _decimal(re.sub("[^0-9.]", "", text))


def _picked_price(money: list[str], whole: str | None, cents: str | None) -> str | None:
    """The first text that starts like money, else one made of the price's parts."""
    picked = next((m.strip(WHITE) for m in money if re.match(f"[$€£][{WHITE}]?[0-9]", m.strip(WHITE))), None)
    if picked is None and whole is not None:
        return f"${whole}" if cents is None else f"${whole}.{cents}"
    return picked


def _marketa(card: Texts) -> tuple:
    price = _picked_price(card["money"], _first(card["whole"]), _first(card["cents"]))
    if price is None:
        price = _picked_price(card["card_money"], _first(card["card_whole"]), _first(card["card_cents"]))
    ratings = map(_filled, (card[c] for c in ("stars", "small", "card_stars", "card_small")))
    rating = next((r for r in ratings if r and r[0] in "0123456789."), None)
    reviews, href = _first(card["reviews"]), _first(card["href"])
    if reviews is not None:
        reviews = re.sub(",", "", re.sub(r"^[()]+|[()]+$", "", reviews.strip(WHITE))).strip(WHITE)
        reviews = int(reviews) if re.match(INTEGER_PATTERN, reviews) and abs(int(reviews)) < 2**63 else 0
    return (
        _first(card["title"]), _digits(price), rating and _decimal(re.match("[0-9.]+", rating)[0]), reviews,
        None if href is None else RELATIVE_LINK_ORIGINS["marketa"] + href, _first(card["image"]),
    )


def _bidlane(card: Texts) -> tuple | None:
    title = _first(card["title"])
    if not title or "results for" in title:
        return None
    return title, _digits(_first(card["money"])), -1.0, -1, _first(card["href"]), _first(card["image"])


def _circuitdepot(card: Texts) -> tuple | None:
    title, href, run = _first(card["title"]), _first(card["href"]), re.search("[0-9,.]+", _first(card["money"]) or "")
    price = run and _decimal(run[0].replace(",", ""))
    if not title or price is None:
        return None
    return title, price, -1.0, -1, None if href is None else RELATIVE_LINK_ORIGINS["circuitdepot"] + href, _first(card["image"])


def _nestegg(card: Texts) -> tuple | None:
    title, href, whole, cents = (_filled(card[c]) for c in ("title", "href", "whole", "cents"))
    if title is None or href is None:
        return None
    price = whole and _decimal(f"{whole.replace(',', '').strip(WHITE)}.{('00' if cents is None else cents).strip(WHITE).lstrip('.')}")
    rating, reviews = re.search("rating-([0-9]+)", _first(card["stars"]) or ""), re.search(r"\(([0-9,]+)\)", _first(card["reviews"]) or "")
    count = reviews and reviews[1].replace(",", "")
    return (
        title.strip(WHITE), price, float(rating[1]) if rating and int(rating[1]) < 2**31 else None,
        int(count) if count and int(count) < 2**63 else None, href, _filled(card["image"]),
    )


# How each shop's card texts become title, price, rating, review count, link and image; None is no listing.
READERS: dict[str, Callable[[Texts], tuple | None]] = {
    "marketa": _marketa, "bidlane": _bidlane, "circuitdepot": _circuitdepot, "nestegg": _nestegg,
}


def listings_of(page_id: int, source: str | None, url: str | None, status: int | None, html: str | None) -> Iterator[tuple]:
    """The listings of one page; none for an error page, a robot check, an unknown shop or a page that fails to parse."""
    shop = (source or "").lower()
    if shop in READERS and status in (None, 200) and html is not None and not is_challenge(source, url, html):
        cards, _, _ = extract.parse_page(extract.layout_of(shop), url, html)
        for place, card in enumerate(cards):
            listing = READERS[shop](dict(card))
            if listing is not None:
                yield page_id, place, *listing


@arrow_udtf(returnType=COLUMNS)
class ExtractListings:
    """Takes any table with the columns page_id, source, url, status and html."""

    def eval(self, pages: pa.RecordBatch) -> Iterator[pa.Table]:
        names = [column.split()[0] for column in COLUMNS.split(", ")]
        for some in small_steps([pages], extract.STEP_PAGES):
            columns = [some.column(c).to_pylist() for c in ("page_id", "source", "url", "status", "html")]
            rows = [row for page in zip(*columns, strict=True) for row in listings_of(*page)]
            values = zip(*rows, strict=True) if rows else [[]] * len(TYPES)
            yield pa.table([pa.array(v, t) for v, t in zip(values, TYPES, strict=True)], names=names)


def register(spark: SparkSession) -> None:
    """Make ``extract_listings`` known to the session's SQL."""
    prepare_python(spark)
    spark.udtf.register(NAME, ExtractListings)
