"""Cuts web pages into text blocks, and makes labelled example pages to learn from."""

from __future__ import annotations

import html
import math
import random
import re
import zlib
from functools import lru_cache

import numpy as np

from shoplens.llm.page_wording import WORDING

# Markup inside these belongs to the block around it; every other tag ends a block.
INLINE = frozenset(
    "a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong "
    "sub sup time tt u var wbr".split()
)
EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# A new tag of the kind on the left ends an open one on the right.
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}

TOKENS = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|noscript|template|title|svg|iframe)\b.*?(?:</\1\s*>|\Z)"
    r"|<[!?][^>]*>"
    r"""|<(/?)([a-zA-Z][^\s/>]*)((?>(?:[^>"']+|"[^"]*"|'[^']*')*)|[^>]*)>""",
    re.DOTALL | re.IGNORECASE,
)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)
NAME_WORDS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
TEXT_WORDS = re.compile(r"[^\W\d_]+")

PATH_SLOTS, WORD_SLOTS, WORDINGS, FIGURES = 512, 2**20, 2, 8
WIDTH = PATH_SLOTS + WORDINGS + FIGURES


class Block:
    """One run of text with the tags and names around it."""

    __slots__ = ("text", "path", "linked")

    def __init__(self, text: str, path: tuple[str, ...], linked: int):
        self.text, self.path, self.linked = text, path, linked


def blocks(page: str) -> list[Block]:
    """The page's text blocks in order; character references decoded, white space reduced to single spaces."""
    found: list[Block] = []
    # Open tags: name, then the words on the path down to it.
    stack: list[tuple[str, tuple[str, ...]]] = []
    parts: list[str] = []
    links, linked = 0, 0

    def end_block() -> None:
        nonlocal linked
        text = " ".join(html.unescape("".join(parts)).split())
        if text:
            found.append(Block(text, stack[-1][1] if stack else (), min(linked, len(text))))
        parts.clear()
        linked = 0

    at = 0
    for token in TOKENS.finditer(page):
        if token.start() > at:
            parts.append(page[at : token.start()])
            linked += (token.start() - at) * (links > 0)
        at = token.end()
        tag = (token[3] or "").lower()
        if not tag:
            continue
        if tag in INLINE:
            if tag == "a":
                links = max(0, links + (-1 if token[2] else 1))
            elif tag == "br":
                parts.append("\n")
            continue
        end_block()
        if token[2]:
            for depth in range(len(stack) - 1, -1, -1):
                if stack[depth][0] == tag:
                    del stack[depth:]
                    break
            continue
        ended = ENDS.get(tag, ())
        while stack and (stack[-1][0] == "p" or stack[-1][0] in ended):
            stack.pop()
        if tag not in EMPTY:
            names = [w.lower() for m in NAMES.findall(token[4] or "") for w in NAME_WORDS.findall("".join(m))]
            stack.append((tag, (stack[-1][1] if stack else ()) + (tag, *names)))
    if at < len(page):
        parts.append(page[at:])
    end_block()
    return found


_SLOTS: dict[tuple[str, ...], np.ndarray] = {}


def _path_slots(path: tuple[str, ...]) -> np.ndarray:
    known = _SLOTS.get(path)
    if known is None:
        if len(_SLOTS) > 100_000:
            _SLOTS.clear()
        names = [name for name in path if name not in ("html", "body", "div")]
        known = _SLOTS[path] = np.unique([zlib.crc32(n.encode()) % PATH_SLOTS for n in names]).astype(np.int64)
    return known


def word_slots(text: str) -> list[int]:
    """Hashes of all different words of a text."""
    return [zlib.crc32(word.encode()) % WORD_SLOTS for word in set(TEXT_WORDS.findall(text.lower()))]


def vectors(found: list[Block], scores: np.ndarray) -> np.ndarray:
    """One row per block: hashed path, what its words speak for, and figures of its text.

    ``scores`` has a number for each word slot, under 0 for words that are typical of other parts than articles.
    """
    made = np.zeros((len(found), WIDTH), dtype=np.float32)
    by_path: dict[tuple[str, ...], list[int]] = {}
    figures = []
    for i, block in enumerate(found):
        by_path.setdefault(block.path, []).append(i)
        text = block.text
        slots = word_slots(text)
        score = float(scores[slots].sum())
        made[i, PATH_SLOTS : PATH_SLOTS + WORDINGS] = math.tanh(score / 4), math.tanh(score / math.sqrt(len(slots) or 1))
        size, spaces = len(text), text.count(" ")
        figures.append((
            min(math.log1p(size) / 6, 1), block.linked / size, min(text.count(".") / (spaces + 1) * 4, 1),
            text[-1] in ".!?\"”", min(i, 10) / 10, min(len(found) - i, 10) / 10, min(spaces / 20, 1), 1,
        ))
    for path, members in by_path.items():
        made[np.ix_(members, _path_slots(path))] = 1
    if found:
        made[:, -FIGURES:] = figures
    return made


# Names that sites give to the parts of a page.
MAIN = "article main content post entry story body text page blog news single copy".split()
PARTS = {
    "menu": "nav navigation menu navbar breadcrumb breadcrumbs topbar links tabs pager pagination toc".split(),
    "head": "header masthead branding logo top site title tagline".split(),
    "foot": "footer bottom copyright legal colophon credits imprint".split(),
    "side": "sidebar aside side widget related recommended popular trending archive categories tags teaser more".split(),
    "notice": "cookie notice banner consent alert gdpr privacy message popup modal overlay warning disclaimer".split(),
    "advert": "ad ads advert advertisement sponsor sponsored promo promotion adsense commercial offer".split(),
    "form": "form search login signup subscribe newsletter contact register share social".split(),
    "comment": "comments comment reply replies discussion respond feedback reviews disqus thread reader".split(),
}
OWN_TAG = {"menu": "nav", "head": "header", "foot": "footer", "side": "aside", "form": "form"}


class ExamplePages:
    """Pages of varied layout, whose article text is known.

    Most are worded in one of several languages: prose in the article, typical
    phrases in the other parts.  The rest has random words, like a language
    that was never seen.
    """

    def __init__(self, seed: int):
        self._random = random.Random(seed)
        self._wording: dict[str, list[str]] | None = None
        self._typical: list[str] = []

    def _words(self, least: int, most: int, kind: str = "") -> str:
        """Prose, or typical phrases for a ``kind`` of part."""
        r = self._random
        end = r.choice([".", ".", ".", "", "!", ":"])
        if kind and self._wording:
            phrases = r.sample(self._wording[kind], k=1 if most < 10 else r.randint(1, 4))
            if kind == "comment" and most > 20:
                phrases.insert(r.randint(0, 1), self._words(least, most))
            return r.choice([". ", " ", " - "]).join(phrases) + end
        letters = "etaoinshrdlucmfw"
        words = ["".join(r.choices(letters, k=r.randint(2, 9))) for _ in range(r.randint(least, most))]
        if self._wording:
            # Articles also have some words that are typical of other parts.
            words = [r.choice(self._typical if r.random() < 0.06 else self._wording[""]) if r.random() < 0.7 else w for w in words]
        return " ".join(words).capitalize() + end

    def _open(self, tag: str, names: list[str]) -> str:
        r = self._random
        if not names or r.random() < 0.1:
            return f"<{tag}>"
        chosen = r.sample(names, k=min(len(names), r.choice([1, 1, 2])))
        glue = r.choice(["-", "_", " "])
        return f'<{tag} {r.choice(["class", "class", "id"])}="{glue.join(chosen)}">'

    def _text(self, long: bool, kind: str = "") -> list[str]:
        """Elements with text; ``long`` as in an article or comment, worded for a ``kind`` of part."""
        r = self._random
        made = []
        paragraph = "<div>{}</div>" if r.random() < 0.25 else "<p>{}"
        for _ in range(r.randint(1, r.choice([4, 9, 9, 40]) if long else 3)):
            shape = r.random()
            if long and shape < 0.8:
                made.append(paragraph.format(self._words(1, r.choice([9, 20, 70, 150]), kind)) + r.choice(["</p>", "</p>", "", "<br>"] if "p" in paragraph else [""]))
            elif shape < 0.88:
                made.append(f"<h{(n := r.randint(1, 4))}>{self._words(2, 9, kind)}</h{n}>")
            elif shape < 0.94:
                made.append("<ul>" + "".join(f"<li>{self._words(1, 14, kind)}</li>" for _ in range(r.randint(1, 5))) + "</ul>")
            else:
                made.append(r.choice(["<div>{}</div>", "<blockquote>{}</blockquote>", "<p>{}</p>", "<td>{}</td>"]).format(self._words(2, 40, kind)))
        return made

    def _part(self, kind: str) -> str:
        r = self._random
        tag = OWN_TAG.get(kind, "div") if r.random() < 0.55 else r.choice(["div", "section", "div", "ul" if kind == "menu" else "div"])
        names = PARTS[kind] if tag != OWN_TAG.get(kind) or r.random() < 0.5 else []
        if not names and tag in ("div", "section", "ul"):
            names = PARTS[kind]
        inside = []
        if kind == "menu" or kind == "side" and r.random() < 0.6:
            item = r.choice(["<li><a href='#'>{}</a></li>", "<a href='#'>{}</a> ", "<li>{}</li>"])
            inside = [item.format(self._words(1, 6 if kind == "side" else 3, kind).strip(".!:")) for _ in range(r.randint(2, 9))]
        elif kind == "form":
            inside = [f"<label>{self._words(1, 4, kind)}</label><input name='a'>", f"<p>{self._words(3, 20, kind)}</p>", f"<button>{self._words(1, 2, kind)}</button>"]
        elif kind == "comment":
            inside = [self._open("div", PARTS[kind]) + f"<p>{self._words(4, 60, kind)}</p></div>" for _ in range(r.randint(1, 6))]
        else:
            inside = self._text(r.random() < 0.3, kind) if r.random() < 0.6 else [self._words(2, 40, kind)]
        if self._wording and kind not in ("head", "side", "foot") and r.random() < 0.3:
            # Only the wording tells what this is.
            return r.choice(["<div>{}</div>", "<p>{}</p>", "<div><p>{}</p></div>"]).format(self._words(4, 40, kind))
        opened = self._open(tag, names)
        if names and "=" not in opened:
            opened = f'<{tag} class="{r.choice(names)}">'
        return opened + "".join(inside) + f"</{tag}>"

    def page(self) -> tuple[str, list[str]]:
        """A page, and the texts of its article's blocks."""
        r = self._random
        self._wording = r.choice([None, *WORDING.values()])
        self._typical = [w for phrases in (self._wording or {}).values() for phrase in phrases for w in phrase.split()]
        article = self._text(long=True)
        if r.random() < 0.8:
            article.insert(0, f"<h1>{self._words(2, 12)}</h1>")
        for _ in range(r.choice([0, 0, 0, 1, 2])):
            # Articles have lines about rights and licences, too.
            article.insert(r.randint(1, len(article)), f"<p>{self._words(2, 9, 'foot')}</p>")
        own = [block.text for element in article for block in blocks(element)]
        for _ in range(r.choice([0, 0, 1, 2])):
            article.insert(r.randint(0, len(article)), self._part(r.choice(["advert", "side", "form", "notice", "menu"])))
        if r.random() < 0.15:
            article.append(self._part("comment"))
        tag = r.choice(["article", "article", "main", "div", "section", "div"])
        opened = self._open(tag, MAIN) if tag in ("div", "section") or r.random() < 0.5 else f"<{tag}>"
        main = opened + "".join(article) + f"</{tag}>"
        if r.random() < 0.4:
            main = self._open(r.choice(["main", "div"]), MAIN[:4] + ["wrapper", "container", "layout"]) + main
        before = [self._part(k) for k in ("head", "menu", "notice", "advert", "side", "form") if r.random() < 0.45]
        after = [self._part(k) for k in ("comment", "side", "advert", "form", "menu", "notice", "foot") if r.random() < 0.45]
        r.shuffle(before)
        return "<html><body>" + "".join([*before, main, *after]) + "</body></html>", own


@lru_cache(maxsize=2)
def word_scores(examples: int = 1_200, seed: int = 1_000_003) -> np.ndarray:
    """For each word slot, how much more rarely its words stand in articles than elsewhere (logarithm).

    Rare words, and those that articles have about as often, count 0: so does
    all prose of a language that was never seen.  The pages are others than
    those that the network learns from.
    """
    source, counts = ExamplePages(seed), np.full((2, WORD_SLOTS), 4.0)
    totals = [0, 0]
    for _ in range(examples):
        page, article = source.page()
        own = set(article)
        for block in blocks(page):
            slots = word_slots(block.text)
            counts[int(block.text in own), slots] += 1
            totals[block.text in own] += len(slots)
    share = totals[1] / totals[0]
    ratio = np.log((counts[1] - 4 + 4 * share) / (counts[0] * share))
    return np.minimum(ratio + 1.5, 0).astype(np.float32)
