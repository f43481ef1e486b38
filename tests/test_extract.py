"""Extraction from small made-up result pages (markup written for the test)."""

import random
from datetime import datetime

import pyarrow as pa

from shoplens.functions.html import Page, SelectorSet
from shoplens.operators import extract, pages

PAGE_DDL = ("page_id long, crawl_id long, source string, category string, url string, page_num int, status int, "
            "fetched_at timestamp_ntz, html string")
TS = datetime(2026, 3, 1)

MARKETA = """<html><head><script>var x = "</div>";</script></head><body>
<div data-component-type="s-search-result"><div class="sg-col-inner">
  <img class="s-image" src="i1.jpg"><h2><a href="/dp/1"><span> Fast &amp; Light   </span></a></h2>
  <span class="a-price"><span class="a-price-whole">68</span><span class="a-price-fraction">05</span></span>
</div></div>
<div data-component-type="s-search-result"><div class="sg-col-inner">
  <h2><a href="/dp/2"><span>Two</span></a></h2>
  <span class="a-offscreen">List: 41.30</span><span class="a-offscreen">$ 37.15</span>
  <i class="a-icon a-icon-star-mini"><span class="a-icon-alt">3.8 out of 5 stars</span></i>
  <div data-cy="reviews-block"><span class="a-size-small puis-normal-weight-text">(2,061)</span></div>
</div></div>
<div data-component-type="s-search-result"><div class="sg-col-inner">
  <span class="a-size-base s-underline-text">1.2K</span></div></div>
<a class="s-pagination-next" href="/find?q=x&amp;page=2">Next</a>
</body></html>"""

BIDLANE = """<ul>
<li class="s-item"><div class="s-item__title"><span>Shop on bidlane: results for laptops</span></div></li>
<li class="s-item"><a class="s-item__link" href="https://b/itm/1"><div class="s-item__title">Results for you</div></a>
  <span class="s-item__price">$3,407.20</span><img class="s-item__image-img" src="b.jpg"></li>
<li class="s-item"><a class="s-item__link" href="https://b/itm/2"><div class="s-item__title">Range</div></a>
  <span class="s-item__price">$10.00 to $14.00</span></li>
<li class="s-item"><div class="s-item__title"></div></li>
</ul><a aria-label="Next page" href="?page=2">next</a>"""

CIRCUIT = """<ul>
<li class="product_wrapper"><div class="image2"><img src="c.jpg"></div><div class="h2"><a href="/product/1">Card One</a></div>
  <div class="price_wrapper"><div class="price"><span itemprop="price">$73.60</span></div></div></li>
<li class="product_wrapper"><div class="h2"><a href="#"></a></div>
  <div class="price_wrapper"><div class="price">$5.00</div></div></li>
<li class="product_wrapper"><div class="h2"><a href="/product/3">No price</a></div></li>
<li class="product_wrapper"><div class="h2"><a href="/product/4">Plain price</a></div>
  <div class="price_wrapper"><div class="price">Was $1,430.00 now $1,180.50</div></div></li>
</ul>"""

NESTEGG = """<div class="item-container"><a class="item-title" href="https://n/p/0">Should not be used</a></div>
<div class="item-cell"><a class="item-img" href="#"><img src="n1.jpg"></a>
  <a class="item-rating rating-4"><span class="item-rating-num">(318)</span></a>
  <a class="item-title" href="https://n/p/1">  Kettle <b>Duo</b></a>
  <ul><li class="price-current">$<strong>2,310</strong><sup>.45</sup></li></ul></div>
<div class="item-cell"><a class="item-title" href="">No link</a></div>
<div class="item-cell"><a class="item-rating"><i class="rating rating-5"></i></a>
  <a class="item-title" href="https://n/p/2">No cents</a>
  <ul><li class="price-current">$<strong>57</strong></li></ul></div>
<a title="Next" href="/pl?d=x&amp;page=2">next</a>"""


def _pages(spark):
    rows = [
        (1, 10, "marketa", "laptops", "https://m.example/find?q=x", 1, None, TS, MARKETA),
        (2, 20, "bidlane", "laptops", "https://b.example/lots/search?kw=x", 1, None, TS, BIDLANE),
        (3, 30, "circuitdepot", "laptops", "https://c.example/dept/1", 1, 200, TS, CIRCUIT),
        (4, 40, "nestegg", None, "https://n.example/pl?d=laptops&x=1", 1, 200, TS, NESTEGG),
        (5, 40, "nestegg", "laptops", "https://n.example/pl?d=laptops", 2, 503, TS, NESTEGG),
        (6, 10, "marketa", "laptops", "https://m.example/find?q=x&page=2", 2, None, TS,
         "<p>Type the characters you see in this image</p>" + MARKETA),
        (7, 50, "othershop", "laptops", "https://o.example/", 1, 200, TS, MARKETA),
    ]
    return spark.createDataFrame(rows, PAGE_DDL)


def _catalog(spark):
    return spark.createDataFrame(
        [("nestegg", "https://n.example", "laptops", "/pl?d=laptops", 1, 5),
         ("marketa", "https://m.example", "laptops", "/find?q=x", 1, 15),
         ("bidlane", "https://b.example", "laptops", "/lots/search?kw=x", 1, 15),
         ("circuitdepot", "https://c.example", "laptops", "/dept/1", 1, 3)],
        "source string, base_url string, category string, path string, position int, max_pages int")


def test_selectors():
    wanted = ["div.a.b p", "a:not(.d)", "a[href*='h']", "a", "[id]", "div a.n", "p a"]
    page = Page('<div class="a b"><p id="x">one<br>two &lt;3</p><a class="n d" href="h">k</a></div><a>last</a>', SelectorSet(wanted))
    found = {selector: [page.text(e) for e in page.select(selector)] for selector in wanted}
    assert found == {"div.a.b p": ["onetwo <3"], "a:not(.d)": ["last"], "a[href*='h']": ["k"], "a": ["k", "last"], "[id]": ["onetwo <3"],
                     "div a.n": ["k"], "p a": []}
    assert [e.attrs for e in page.select("a", page.select("div a.n")[0].parent)] == [{"class": "n d", "href": "h"}]


class ParserPage(Page):
    """A page that is always read by the standard library's parser."""

    def _read_regular(self, markup):
        return False


def test_regular_markup_reads_like_the_standard_parser():
    pieces = ['<p class="x y">', "<p>", "</p>", '<a href="?a=1&amp;b=2" class="x">', "</a>", "<br>", '<img src="i" />', "<B ID=\"q\">", "</b >", "&lt;", "&nbsp",
              " a > b ", "\n", "<!-- note -->", "<!DOCTYPE html>", "<script>if (a < b) '</p>'</script>", "<style>", "</style>", "< ", "<p class=x>", "&", "text",
              "<input disabled>", "<!-- a > b -->", "</", "<p class='x'>"]
    r, selectors = random.Random(5), ["p.x", "p", "a.x", "b", "[src]", "p a", "input[disabled]", "style"]
    for _ in range(3000):
        markup = "".join(r.choices(pieces, k=r.randint(0, 12)))
        pages_read = [kind(markup, SelectorSet(selectors)) for kind in (Page, ParserPage)]
        found = [[(e.tag, e.attrs, e.at, e.last, e.own_text, p.text(e)) for s in selectors for e in p.select(s)] + [p.text(p.root)] for p in pages_read]
        assert found[0] == found[1], markup


def test_rows_per_shop(spark):
    rows = {(r.page_id, r.card_pos): r for r in pages.extract_registered(_pages(spark)).collect()}
    # marketa: every card, even untitled; whole+fraction; money candidate; lenient reviews.
    assert rows[(1, 0)].title == "Fast & Light" and rows[(1, 0)].price == 68.05
    assert rows[(1, 0)].url == "https://www.marketa.example/dp/1" and rows[(1, 0)].review_count is None
    assert (rows[(1, 1)].price, rows[(1, 1)].rating, rows[(1, 1)].review_count) == (37.15, 3.8, 2061)
    assert rows[(1, 2)].title is None and rows[(1, 2)].review_count == 0
    # bidlane: the lower-case banner is skipped, 'Results for' passes, ranges are NULL.
    assert (2, 0) not in rows and (2, 3) not in rows
    assert (rows[(2, 1)].price, rows[(2, 1)].rating, rows[(2, 1)].review_count) == (3407.2, -1.0, -1)
    assert rows[(2, 2)].price is None
    # circuitdepot: title and price required; first number of the text.
    assert sorted(k[1] for k in rows if k[0] == 3) == [0, 3]
    assert rows[(3, 0)].url == "https://www.circuitdepot.example/product/1" and rows[(3, 3)].price == 1430.0
    # nestegg: first matching card layout only; title and link required; missing cents mean 00.
    assert sorted(k[1] for k in rows if k[0] == 4) == [0, 2]
    assert (rows[(4, 0)].title, rows[(4, 0)].price, rows[(4, 0)].rating, rows[(4, 0)].review_count) == \
        ("Kettle", 2310.45, 4.0, 318)
    assert rows[(4, 2)].price == 57.0 and rows[(4, 2)].rating is None
    # error, challenge and unregistered pages give nothing.
    assert not any(k[0] in (5, 6, 7) for k in rows)


def test_page_status_and_links(spark):
    states = {r.page_id: r.state for r in pages.page_status(_pages(spark)).collect()}
    assert states == {1: "ok", 2: "ok", 3: "ok", 4: "ok", 5: "error", 6: "challenge", 7: "ok"}
    links = {r.page_id: r.next_url for r in pages.next_page_links(_pages(spark), _catalog(spark)).collect()}
    assert links == {1: "https://m.example/find?q=x&page=2", 2: "https://b.example/lots/search?page=2",
                     4: "https://n.example/pl?d=x&page=2"}


def test_tagging_and_use(spark):
    p, c = _pages(spark), _catalog(spark)
    tagged = {r.page_id: r.category for r in pages.tag_listings(p, c).collect()}
    assert tagged[4] == "laptops"
    used = {r.page_id: (r.listings, r.used) for r in pages.pages_until_empty(p, c).collect()}
    assert used[1] == (3, True) and used[6] == (0, True)
    # An error page yields nothing yet still counts as used; it is skipped as unusable instead.
    assert used[5] == (0, True)


def test_layout_changes_are_noticed(spark):
    html = {11: "<p>nothing known</p>", 12: "No results found.", 13: '<li class="s-item"><b class="s-item__name">Renamed</b></li>',
            14: '<li class="s-item"><b class="s-item__title">Pan</b></li>', 15: BIDLANE}
    rows = [(i, 1, "bidlane", "x", "https://b.example/", 1, 200, TS, h) for i, h in html.items()]
    found = pages.parse_failures(spark.createDataFrame(rows, PAGE_DDL)).collect()
    assert [tuple(r) for r in found] == [("bidlane", 5, 3, 11, "no cards")]


def test_parse_errors_are_reported_not_raised(spark):
    extract.register_layout("brokenshop", extract.Layout(cards=("li::before",), fields={}))
    extract.register_typing("brokenshop", extract.type_bidlane)
    try:
        df = spark.createDataFrame([(9, 1, "brokenshop", "x", "https://x/", 1, 200, TS, "<li></li>")], PAGE_DDL)
        parsed = pages.parsed_ok_pages(df).collect()
        assert parsed[0].parse_error.startswith("ValueError") and parsed[0].cards == []
    finally:
        extract._LAYOUTS.pop("brokenshop", None)
        extract._TYPINGS.pop("brokenshop", None)


def test_a_task_holds_the_cards_of_few_pages():
    html = "<ul><li class='s-item'><span class='s-item__title'>Pot</span></li></ul>"
    pages = pa.RecordBatch.from_pydict({"page_id": list(range(1000)), "source": ["bidlane"] * 1000, "url": ["u"] * 1000, "html": [html] * 1000})
    parts = list(extract.read_batches([pages], {"bidlane": extract.BIDLANE}, ["page_id"]))
    assert max(map(len, parts)) <= 50
    rows = [row for part in parts for row in part.to_pylist()]
    assert [row["page_id"] for row in rows] == list(range(1000)) and all(len(row["cards"]) == 1 for row in rows)
