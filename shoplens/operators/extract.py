"""Extracting listing cards from stored search-result pages.

A shop's page layout is data: which elements are cards, and where the texts of
each field may stand.  One reader applies any layout inside a single
``mapInArrow`` pass and returns the candidate texts as found; a page that
fails to parse is reported in ``parse_error`` instead of failing the job.

Choosing among the candidates, typing and filtering happen in native Spark
columns (``type_cards``) with the parsers of ``shoplens.functions.numeric``.
New shops are added with ``register_layout`` and ``register_typing``.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property, reduce
from operator import or_
from urllib.parse import urljoin

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplens.batches import prepare_python, small_steps
from shoplens.functions import numeric as num
from shoplens.functions.html import Element, Page, SelectorSet
from shoplens.functions.text import RELATIVE_LINK_ORIGINS, absolute_url

# Pages whose cards a task holds at once.
STEP_PAGES = 50
# Values of ``Place.take`` besides attribute names.
TEXT = "text of the element and all below it"
OWN_TEXT = "first text directly inside the element"


@dataclass(frozen=True)
class Place:
    """Where a field's text may stand: elements by selector, inside the first ``within`` if given.

    The first element that has the wanted text or attribute counts, or all of
    them with ``every``.
    """
    selector: str
    take: str = TEXT
    within: str | None = None
    every: bool = False

    def texts(self, page: Page, node: Element) -> list[str]:
        if self.within is not None:
            inner = page.select(self.within, node)
            if not inner:
                return []
            node = inner[0]
        found = []
        for element in page.select(self.selector, node):
            if self.take == TEXT:
                text = page.text(element).strip()
            else:
                text = element.own_text if self.take == OWN_TEXT else element.attrs.get(self.take)
            if text is not None:
                found.append(text)
                if not self.every:
                    break
        return found


@dataclass(frozen=True)
class Layout:
    """A shop's result page: selectors of its cards (the first that matches anything
    counts), places of each field's texts in a card, and places of the next-page link."""
    cards: tuple[str, ...]
    fields: dict[str, tuple[Place, ...]]
    next_page: tuple[Place, ...] = ()

    @cached_property
    def selectors(self) -> SelectorSet:
        """All selectors of the layout, to be matched in one walk over a page."""
        places = [place for group in (*self.fields.values(), self.next_page) for place in group]
        return SelectorSet([*self.cards, *(p.selector for p in places), *(p.within for p in places if p.within)])

    def read(self, markup: str | None) -> tuple[list[dict[str, list[str]]], str | None]:
        """Candidate texts of every card by field, and the link to the next page as written."""
        page = Page(markup, self.selectors)
        found = next(filter(None, map(page.select, self.cards)), [])
        cards = [{name: _gather(page, card, places) for name, places in self.fields.items()} for card in found]
        return cards, next(filter(None, _gather(page, page.root, self.next_page)), None)


def _gather(page: Page, node: Element, places: tuple[Place, ...]) -> list[str]:
    return [text for place in places for text in place.texts(page, node)]


def _all(take: str, *selectors: str, within: str | None = None) -> tuple[Place, ...]:
    return tuple(Place(s, take, within) for s in selectors)


# Where the shops put things on their pages.
INNER = "div.sg-col-inner"
STARS = ("i.a-icon-star-mini span.a-icon-alt", "i.a-icon-star span.a-icon-alt", ".a-icon-alt")
NESTEGG_TITLES = ("a.item-title", ".item-title", "h3 a", ".product-title")

MARKETA = Layout(
    cards=("div[data-component-type='s-search-result']",),
    fields={
        "title": _all(TEXT, "h2 span", within=INNER),
        "href": (Place("h2 a", "href", INNER), Place("a[href*='/dp/']", "href")),
        "money": (Place(".a-offscreen", TEXT, INNER, every=True),),
        "whole": _all(TEXT, ".a-price-whole", within=INNER),
        "cents": _all(TEXT, ".a-price-fraction", within=INNER),
        "card_money": (Place(".a-offscreen", every=True),),
        "card_whole": _all(TEXT, ".a-price-whole"),
        "card_cents": _all(TEXT, ".a-price-fraction"),
        "stars": _all(TEXT, *STARS, within=INNER),
        "small": _all(TEXT, "span.a-size-small.a-color-base", within=INNER),
        "card_stars": _all(TEXT, *STARS),
        "card_small": _all(TEXT, "span.a-size-small.a-color-base"),
        "reviews": _all(TEXT, "div[data-cy='reviews-block'] span.a-size-small.puis-normal-weight-text",
                        "span.a-size-base.s-underline-text", within=INNER),
        "image": _all("src", "img.s-image", within=INNER),
    },
    next_page=_all("href", "a.s-pagination-next:not(.s-pagination-disabled)"),
)

BIDLANE = Layout(
    cards=("li.s-item",),
    fields={
        "title": _all(TEXT, ".s-item__title"),
        "href": _all("href", "a.s-item__link"),
        "money": _all(TEXT, ".s-item__price"),
        "image": _all("src", ".s-item__image-img"),
    },
    next_page=_all("href", "a.pagination__next", "a[aria-label='Next page']"),
)

CIRCUITDEPOT = Layout(
    cards=("li.product_wrapper",),
    fields={
        "title": _all(TEXT, ".h2 a"),
        "href": _all("href", ".h2 a"),
        "money": _all(TEXT, ".price_wrapper .price span[itemprop='price']", ".price_wrapper .price"),
        "image": _all("src", ".image2 img"),
    },
)

NESTEGG = Layout(
    cards=("div.item-cell", ".item-container", "[data-testid='product-item']", ".product-item"),
    fields={
        "title": _all(OWN_TEXT, *NESTEGG_TITLES),
        "href": _all("href", *NESTEGG_TITLES),
        "whole": _all(OWN_TEXT, "li.price-current strong", ".price-current strong", ".price .price-main"),
        "cents": _all(OWN_TEXT, "li.price-current sup", ".price-current sup", ".price .price-decimal"),
        "stars": _all("class", "a.item-rating"),
        "reviews": _all(OWN_TEXT, "span.item-rating-num"),
        "image": (Place("a.item-img img", "src"), Place("a.item-img img", "data-src"), Place("img", "src")),
    },
    next_page=_all("href", 'a[title="Next"]', 'a[aria-label="Next"]', ".pagination .next", ".pager .next"),
)

_LAYOUTS: dict[str, Layout] = {
    "marketa": MARKETA, "bidlane": BIDLANE, "circuitdepot": CIRCUITDEPOT, "nestegg": NESTEGG,
}
_TYPINGS: dict[str, Callable[[], "CardTyping"]] = {}


def register_layout(source: str, layout: Layout) -> None:
    """Register where a shop puts its card texts (key compared lower-cased)."""
    _LAYOUTS[source.lower()] = layout


def register_typing(source: str, typing: Callable[[], "CardTyping"]) -> None:
    """Register how a shop's card texts become typed listing columns."""
    _TYPINGS[source.lower()] = typing


def layout_of(source: str) -> Layout | None:
    return _LAYOUTS.get(source.lower())


def registered_sources() -> list[str]:
    return sorted(set(_LAYOUTS) & set(_TYPINGS))


_PARSED = "shop string, cards array<map<string, array<string>>>, next_url string, parse_error string"
_ARROW_PARSED = (pa.string(), pa.list_(pa.map_(pa.string(), pa.list_(pa.string()))), pa.string(), pa.string())


def parse_page(layout: Layout | None, url: str | None, html: str | None) -> tuple[list, str | None, str | None]:
    """Cards, next-page link and error of one page."""
    if layout is None:
        return [], None, None
    try:
        cards, href = layout.read(html)
        return [list(card.items()) for card in cards], urljoin(url or "", href) if href else None, None
    except Exception as error:
        return [], None, f"{type(error).__name__}: {error}"


def read_batches(batches: Iterable[pa.RecordBatch], layouts: dict[str, Layout], kept: Sequence[str]) -> Iterator[pa.RecordBatch]:
    """The ``kept`` columns of each page and what was read from it, a few pages at a time: cards take far more memory than markup."""
    for batch in small_steps(batches, STEP_PAGES):
        shops = [None if s is None else s.lower() for s in batch.column("source").to_pylist()]
        urls, markup = batch.column("url").to_pylist(), batch.column("html").to_pylist()
        read = [parse_page(layouts.get(s), u, h) for s, u, h in zip(shops, urls, markup)]
        made = [shops, *([r[i] for r in read] for i in range(3))]
        yield pa.RecordBatch.from_arrays(
            [batch.column(c) for c in kept] + [pa.array(v, t) for v, t in zip(made, _ARROW_PARSED)],
            names=[*kept, "shop", "cards", "next_url", "parse_error"])


def parse_pages(pages: DataFrame) -> DataFrame:
    """Each page with its cards' candidate texts, the resolved next-page link and the
    parse error if any, in place of its markup.  Every page is parsed where it is
    read; smaller input splits give more tasks."""
    prepare_python(pages.sparkSession)
    layouts = dict(_LAYOUTS)  # shipped with the task, so layouts registered at run time apply
    kept = [c for c in pages.columns if c != "html"]
    schema = T.StructType([pages.schema[c] for c in kept] + T.StructType.fromDDL(_PARSED).fields)
    return pages.mapInArrow(lambda batches: read_batches(batches, layouts, kept), schema)


# ---- typing (native columns) ------------------------------------------------------

@dataclass(frozen=True)
class CardTyping:
    """How a shop's card texts become listing columns: one expression per
    output column over the card-text columns, plus the predicate a card must
    meet to give a row."""
    keep: Column
    title: Column
    price: Column
    rating: Column
    review_count: Column
    url: Column
    img_url: Column


def first(field: str) -> Column:
    """The field's first candidate text; NULL without any."""
    return F.get(F.col("texts")[field], 0)


def first_filled(field: str) -> Column:
    """The field's first candidate text that isn't empty."""
    return F.get(F.filter(F.col("texts")[field], lambda text: text != ""), 0)


def type_marketa() -> CardTyping:
    """One row per card, even untitled.  Prices and ratings are looked for in the card's
    inner part, then in all of it; review counts are read leniently."""
    price = F.coalesce(
        num.price_pick_candidate(F.col("texts")["money"], first("whole"), first("cents")),
        num.price_pick_candidate(F.col("texts")["card_money"], first("card_whole"), first("card_cents")))
    ratings = F.array(*map(first_filled, ("stars", "small", "card_stars", "card_small")))
    rating = F.get(F.filter(ratings, lambda text: text.rlike("^[0-9.]")), 0)
    return CardTyping(F.lit(True), first("title"), num.price_from_text(price), num.rating_from_text(rating),
                      num.reviews_lenient(first("reviews")), absolute_url(F.lit("marketa"), first("href")),
                      first("image"))


def type_bidlane() -> CardTyping:
    """Titled cards that are not the 'results for' banner; ratings not collected."""
    title = first("title")
    return CardTyping((title != "") & ~title.contains("results for"), title, num.price_from_text(first("money")),
                      F.lit(-1.0), F.lit(-1), first("href"), first("image"))


def type_circuitdepot() -> CardTyping:
    """Cards with a non-empty title and a readable price; ratings not collected."""
    title, price = first("title"), num.price_first_number(first("money"))
    url = absolute_url(F.lit("circuitdepot"), first("href"), RELATIVE_LINK_ORIGINS)
    return CardTyping((title != "") & price.isNotNull(), title, price, F.lit(-1.0), F.lit(-1), url, first("image"))


def type_nestegg() -> CardTyping:
    """Cards with a title and a link; price from whole and cents parts."""
    title, href = first_filled("title"), first_filled("href")
    return CardTyping(title.isNotNull() & href.isNotNull(), num.strip_ws(title),
                      num.price_from_parts(first_filled("whole"), first_filled("cents")),
                      num.rating_from_class(first("stars")), num.reviews_in_parens(first("reviews")),
                      href, first_filled("image"))


register_typing("marketa", type_marketa)
register_typing("bidlane", type_bidlane)
register_typing("circuitdepot", type_circuitdepot)
register_typing("nestegg", type_nestegg)

_OUTPUT_TYPES = (("title", "string"), ("price", "double"), ("rating", "double"), ("review_count", "bigint"),
                 ("url", "string"), ("img_url", "string"))


def card_texts(parsed: DataFrame) -> DataFrame:
    """One row per card of parsed pages: the page's columns, ``card_pos`` and ``texts`` by field."""
    page = [c for c in parsed.columns if c not in ("cards", "next_url", "parse_error")]
    return parsed.select(*page, F.posexplode("cards").alias("card_pos", "texts"))


def type_cards(cards: DataFrame, sources: list[str] | None = None, keep_columns: Sequence[str] = ()) -> DataFrame:
    """Apply each shop's typing to its cards in one projection.

    Every output column is a CASE over the card's shop, so the cards (and the
    parse behind them) are read once whatever the number of shops.
    ``keep_columns`` names columns of the page to return with each row.
    """
    typings = _typings(sources)
    shop = F.col("shop")
    outputs = []
    for column, dtype in _OUTPUT_TYPES:
        expr = None
        for name, t in typings.items():
            value = getattr(t, column).cast(dtype)
            expr = F.when(shop == name, value) if expr is None else expr.when(shop == name, value)
        outputs.append((expr if expr is not None else F.lit(None).cast(dtype)).alias(column))
    return cards.filter(is_listing(sources)).select("page_id", "card_pos", *keep_columns, *outputs)


def _typings(sources: list[str] | None) -> dict[str, CardTyping]:
    return {shop: _TYPINGS[shop]() for shop in (registered_sources() if sources is None else sources)}


def is_listing(sources: list[str] | None = None) -> Column:
    """Whether a card, given as ``shop`` and ``texts``, becomes a listing."""
    met = [(F.col("shop") == name) & F.coalesce(t.keep, F.lit(False)) for name, t in _typings(sources).items()]
    return reduce(or_, met, F.lit(False))
