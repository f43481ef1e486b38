"""Jobs over stored search-result pages and the shop catalogue.

From ``shop_pages`` (one row per fetched page) and ``shop_catalog`` (what each
shop is crawled for) these build the start URLs, classify pages, extract and
tag listing cards, decide which pages a crawl really used, follow next-page
links, and count what was harvested.  Per-page work is one parse in
``mapInArrow``; everything else is joins, windows and aggregates keyed by page
or by crawl.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplens.operators.extract import card_texts, is_listing, parse_pages, registered_sources, type_cards
from shoplens.operators.joins import broadcast_if_small
from shoplens.operators.markers import BIDLANE_CHALLENGE_MARKERS, BIDLANE_CHALLENGE_URL_PART, MARKETA_CHALLENGE_MARKERS
from shoplens.session import cut_lineage

# Shops that page by URL parameter rather than by following links.
URL_PAGED_SHOPS = ("circuitdepot",)
UNKNOWN_CATEGORY = "unknown"


# ---- page classification and start URLs ----------------------------------------

def page_state(pages: DataFrame) -> DataFrame:
    """Add ``state``: 'error' (non-200 status), 'challenge' (robot check) or 'ok'.

    A NULL status counts as loaded.
    """
    html, src = F.col("html"), F.col("source")
    marketa = F.lit(False)
    for m in MARKETA_CHALLENGE_MARKERS:
        marketa = marketa | html.contains(m)
    lower = F.lower(html)
    bidlane = F.col("url").contains(BIDLANE_CHALLENGE_URL_PART)
    for m in BIDLANE_CHALLENGE_MARKERS:
        bidlane = bidlane | lower.contains(m)
    challenge = ((src == "marketa") & marketa) | ((src == "bidlane") & bidlane)
    state = (F.when(F.col("status").isNotNull() & (F.col("status") != 200), "error")
             .when(challenge, "challenge").otherwise("ok"))
    return pages.withColumn("state", state)


def page_status(pages: DataFrame) -> DataFrame:
    return page_state(pages).select("page_id", "source", "state")


def page_urls(catalog: DataFrame) -> DataFrame:
    """Start URLs: page 1 for every entry; pages 2..max_pages for URL-paged shops."""
    base = F.concat(F.col("base_url"), F.col("path"))
    pages = F.when(F.col("source").isin(*URL_PAGED_SHOPS), F.sequence(F.lit(1), F.col("max_pages"))) \
        .otherwise(F.array(F.lit(1)))
    exploded = catalog.select("source", "category", base.alias("_base"), F.explode(pages).alias("page_num"))
    sep = F.when(F.col("_base").contains("search_results.aspx"), "&page=").otherwise("?page=")
    url = F.when(F.col("page_num") == 1, F.col("_base")) \
        .otherwise(F.concat(F.col("_base"), sep, F.col("page_num").cast("string")))
    return exploded.select("source", "category", F.col("page_num").cast("int"), url.alias("url"))


def source_limits(catalog: DataFrame) -> DataFrame:
    """One row per shop: its page limit."""
    return catalog.groupBy("source").agg(F.max("max_pages").alias("max_pages"))


def _with_entries(df: DataFrame, catalog: DataFrame, needle: Column) -> DataFrame:
    """``df`` with ``_entries``, its shop's catalogue entries in order (position, ``needle``, category).

    Only the catalogue, one row per shop, moves to join; ``df`` stays in place.
    """
    entry = F.struct("position", needle.alias("needle"), "category")
    by_shop = catalog.groupBy(F.col("source").alias("_src")).agg(F.sort_array(F.collect_list(entry)).alias("_entries"))
    return df.join(broadcast_if_small(by_shop), df["source"] == F.col("_src"), "left").drop("_src")


def resolve_category(pages: DataFrame, catalog: DataFrame) -> DataFrame:
    """Add ``resolved_category``: the page's category, else the category of the
    catalogue entry (same shop, smallest position) whose start URL prefixes the
    page URL, else 'unknown'."""
    starts = F.filter("_entries", lambda e: F.col("url").startswith(e["needle"]))
    category = F.coalesce(F.col("category"), F.get(starts, 0)["category"], F.lit(UNKNOWN_CATEGORY))
    return _with_entries(pages, catalog, F.concat("base_url", "path")).withColumn("resolved_category", category).drop("_entries")


# ---- extraction ----------------------------------------------------------------------

def parsed_ok_pages(pages: DataFrame, sources: Sequence[str] | None = None) -> DataFrame:
    """Parse the usable pages of the registered shops (one row per page)."""
    shops = list(sources) if sources is not None else registered_sources()
    ok = page_state(pages).filter((F.col("state") == "ok") & F.lower(F.col("source")).isin(*shops))
    return parse_pages(ok)


def extract_cards(pages: DataFrame, sources: Sequence[str] | None = None) -> DataFrame:
    """Typed card rows ``(page_id, card_pos, title, price, rating, review_count,
    url, img_url)`` of usable pages, each page read by its shop's rules."""
    shops = list(sources) if sources is not None else registered_sources()
    return type_cards(card_texts(parsed_ok_pages(pages, shops)), shops)


def extract_registered(pages: DataFrame) -> DataFrame:
    """Every page handled by the extractor registered under its lower-cased source."""
    return extract_cards(pages)


def parsed_pages(pages: DataFrame) -> DataFrame:
    """Parse all pages, one row each; unusable pages and those of unknown shops have no cards."""
    state = page_state(pages)
    return parse_pages(state.withColumn("html", F.when(F.col("state") == "ok", F.col("html"))))


def tag_listings(pages: DataFrame, catalog: DataFrame) -> DataFrame:
    """Extracted rows with the shop and resolved category of their page."""
    return tagged_rows(parsed_ok_pages(resolve_category(pages, catalog)))


def page_yields(parsed: DataFrame, *columns: str) -> DataFrame:
    """Per parsed page its number of ``listings``, 0 included, and the given columns of the page."""
    cards = parsed.select("page_id", "shop", *columns, F.explode_outer("cards").alias("texts"))
    kept = [F.first(c).alias(c) for c in columns]
    return cards.groupBy("page_id").agg(*kept, F.count_if(F.col("texts").isNotNull() & is_listing()).alias("listings"))


def pages_until_empty(pages: DataFrame, catalog: DataFrame, parsed: DataFrame | None = None) -> DataFrame:
    """Mark the pages a crawl really used: within the shop's page limit and not
    after a page (same crawl, shop and category) that yielded no listings.

    ``parsed`` has all pages after ``resolve_category`` and ``parsed_pages``,
    if they are at hand.
    """
    if parsed is None:
        parsed = parsed_pages(resolve_category(pages, catalog))
    counted = page_yields(parsed, "crawl_id", "source", "resolved_category", "page_num")
    counted = counted.join(broadcast_if_small(source_limits(catalog)), "source", "left")
    earlier = (Window.partitionBy("crawl_id", "source", "resolved_category").orderBy("page_num")
               .rangeBetween(Window.unboundedPreceding, -1))
    empty_before = F.coalesce(F.max(F.col("listings") == 0).over(earlier), F.lit(False))
    used = (F.col("page_num") <= F.col("max_pages")) & ~empty_before
    return counted.select("page_id", "crawl_id", "source", F.col("resolved_category").alias("category"),
                          "page_num", "listings", F.coalesce(used, F.lit(False)).alias("used"))


def next_page_links(pages: DataFrame, catalog: DataFrame, *columns: str) -> DataFrame:
    """Resolved next-page link of each usable page below its shop's page limit, with the given columns of the page.

    Links of a shop that needs listings on the page (nestegg) count only when
    the page gave at least one row.
    """
    linked = parsed_ok_pages(pages).where(F.col("next_url").isNotNull())
    found = page_yields(linked, "source", "page_num", "next_url", *columns)
    found = found.join(broadcast_if_small(source_limits(catalog)), "source")
    needs_rows = F.lower("source") == "nestegg"
    keep = (F.col("page_num") < F.col("max_pages")) & (~needs_rows | (F.col("listings") > 0))
    return found.filter(keep).select("page_id", "next_url", *columns)


def parse_report(parsed: DataFrame) -> DataFrame:
    """Per parsed page: its shop, the number of cards found and the parse error, if any."""
    return parsed.select("page_id", "shop", F.size("cards").alias("cards"), "parse_error",
                         F.col("parse_error").isNotNull().alias("failed"))


def pages_to_records(pages: DataFrame, catalog: DataFrame, checkpoint: bool = True,
                     report_path: str | None = None, keep_columns: Sequence[str] = ()) -> DataFrame:
    """Tagged listing records from usable pages that the crawl really used.

    The parsed cards are materialised once (in the shared checkpoint folder)
    because both the page-use decision and the final rows read them.  With
    ``report_path``, a per-page parse report (see ``parse_report``) is written
    there as Parquet.  ``keep_columns`` names further columns of the page to
    return with each row.
    """
    parsed = parsed_pages(resolve_category(pages, catalog))
    if checkpoint:
        parsed = cut_lineage(parsed)
    if report_path:
        usable = parsed.where((F.col("state") == "ok") & F.col("shop").isin(*registered_sources()))
        parse_report(usable).write.mode("overwrite").parquet(report_path)
    rows = tagged_rows(parsed, keep_columns)
    use = pages_until_empty(pages, catalog, parsed).filter(F.col("used")).select("page_id")
    return rows.join(use, "page_id", "left_semi")


def tagged_rows(parsed: DataFrame, keep_columns: Sequence[str] = ()) -> DataFrame:
    """Listing rows of parsed pages with the shop, category and time of their page.

    ``parsed`` carries its pages' columns, ``resolved_category`` among them, so
    nothing is joined back.
    """
    rows = type_cards(card_texts(parsed), keep_columns=["source", "resolved_category", "fetched_at", *keep_columns])
    return rows.select(
        "page_id", "card_pos", "source", F.col("resolved_category").alias("category"), "title", "price", "rating",
        "review_count", "url", "img_url", F.col("fetched_at").cast("timestamp_ntz").alias("scraped_at"), *keep_columns)


def failed_shops(parsed: DataFrame) -> DataFrame:
    """Shops with pages that raised an error when parsed: how many, and one of the errors."""
    return (parsed.filter(F.col("parse_error").isNotNull())
            .groupBy("shop").agg(F.count(F.lit(1)).alias("failed_pages"), F.min("parse_error").alias("example_error")))


def parse_failures(pages: DataFrame) -> DataFrame:
    """Per shop, how many usable pages gave no cards, no titled listings or no prices.

    Tells when a shop changed its layout.  A page that says it has no results
    is none of these.  Repeated pages each count.
    """
    said_empty = F.coalesce(F.col("html").contains("No results found"), F.lit(False))
    parsed = cut_lineage(parsed_ok_pages(pages.withColumn("said_empty", said_empty)))
    titled = F.coalesce(F.col("title") != "", F.lit(False))
    rows = type_cards(card_texts(parsed)).groupBy("page_id").agg(
        F.count_if(titled).alias("titled"), F.count_if(titled & F.col("price").isNotNull()).alias("priced"))
    error = (F.when(F.size("cards") == 0, F.when(~F.col("said_empty"), "no cards"))
             .when(F.coalesce("titled", F.lit(0)) == 0, "no listings").when(F.col("priced") == 0, "no prices"))
    judged = parsed.join(rows, "page_id", "left").select("source", "page_id", error.alias("error"))
    failed = F.when(F.col("error").isNotNull(), F.struct("page_id", "error"))
    counts = judged.groupBy("source").agg(
        F.count(F.lit(1)).alias("pages"), F.count("error").alias("failed_pages"), F.min(failed).alias("first"))
    return counts.select(
        "source", "pages", "failed_pages", F.col("first.page_id").alias("example_page_id"),
        F.col("first.error").alias("example_error"))


def union_sources(pages: DataFrame, catalog: DataFrame, failures_path: str | None = None) -> DataFrame:
    """All shops' tagged card rows concatenated by name, duplicates kept.

    A shop whose pages fail to parse contributes no rows for them and does not
    stop the others; with ``failures_path`` the shops with failed pages are
    written there (see ``failed_shops``).
    """
    parsed = parsed_ok_pages(resolve_category(pages, catalog))
    if failures_path:
        parsed = cut_lineage(parsed)
        failed_shops(parsed).write.mode("overwrite").parquet(failures_path)
    return tagged_rows(parsed)


def harvest_counts(records: DataFrame) -> DataFrame:
    """Rows and distinct pages per (source, category, page_num) with roll-up subtotals."""
    return (records.rollup("source", "category", "page_num")
            .agg(F.count(F.lit(1)).alias("listings"), F.count_distinct("page_id").alias("pages"))
            .select("source", "category", F.col("page_num").cast("int"), "listings", "pages"))


def infer_category(records: DataFrame, catalog: DataFrame) -> DataFrame:
    """Fill a NULL or empty category from the first catalogue entry (smallest
    position, same source) whose search path occurs in the URL; else NULL."""
    needs = F.col("category").isNull() | (F.col("category") == "")
    within = F.filter("_entries", lambda e: F.col("url").contains(e["needle"]))
    category = F.when(needs, F.get(within, 0)["category"]).otherwise(F.col("category"))
    return _with_entries(records, catalog, F.col("path")).select("id", "source", "url", category.alias("category"))


def crawl_reach(pages: DataFrame, catalog: DataFrame) -> DataFrame:
    """Pages each crawl reaches from its start pages by following next-page
    links, with the smallest depth; never deeper than the shop's page limit.

    Pages of one crawl with the same URL are one node.  The links between nodes
    are prepared once.  Each round doubles the length of the jumps: all nodes
    reached so far jump, then two jumps in a row become one.  So the rounds
    grow with the logarithm of the page limit.
    """
    at = ["crawl_id", "url"]
    starts = broadcast_if_small(page_urls(catalog).select(
        F.col("source").alias("_src"), F.col("url").alias("_url"), F.col("page_num").alias("_pn")))
    stored = pages.select("page_id", "crawl_id", "source", "url", "page_num")
    first = stored.join(starts, (F.col("source") == F.col("_src")) & (F.col("url") == F.col("_url")) &
                        ((F.col("_pn") == 1) | (F.col("page_num") == F.col("_pn"))), "left_semi").select(*at, F.lit(True).alias("start"))
    sources = stored.groupBy(*at).agg(F.min("page_id").alias("node"), F.min("source").alias("source"))
    nodes = cut_lineage(sources.join(first.distinct(), at, "left").join(broadcast_if_small(source_limits(catalog)), "source"))

    links = next_page_links(pages, catalog, *at).select(*at, F.col("next_url"))
    targets = nodes.select("crawl_id", F.col("url").alias("next_url"), F.col("node").alias("to"))
    jumps = cut_lineage(links.join(nodes.select(*at, "node"), at).join(targets, ["crawl_id", "next_url"]).select("node", "to").distinct())
    limits = nodes.select("node", "max_pages")
    reached = nodes.where("start and max_pages >= 1").select("node", F.lit(1).alias("depth"))
    length, deepest = 1, source_limits(catalog).agg(F.max("max_pages")).first()[0] or 0
    while length < deepest:
        further = reached.join(jumps, "node").select(F.col("to").alias("node"), (F.col("depth") + length).alias("depth"))
        further = further.join(limits, "node").where("depth <= max_pages").select("node", "depth")
        reached = cut_lineage(reached.union(further).groupBy("node").agg(F.min("depth").alias("depth")))
        length *= 2
        if length < deepest:
            onward = jumps.select(F.col("node").alias("to"), F.col("to").alias("next"))
            jumps = cut_lineage(jumps.join(onward, "to").select("node", F.col("next").alias("to")).distinct())
    found = nodes.join(reached, "node").select(*at, "depth")
    return stored.join(found, at).select("page_id", "crawl_id", F.col("depth").cast("int"))
