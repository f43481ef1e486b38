"""Reads the elements of a page and matches CSS selectors on the way.

Used inside ``mapInArrow`` tasks to select text from stored pages.  The page is
walked once.  As an element opens, all elements around it are known, so it is
matched right then against every selector asked for.  A query afterwards only
looks up positions.

Markup of the common regular form is cut into tags by one pattern.  A page with
anything else is read by the standard library's slower ``html.parser``, which
knows all the ways in which markup can be irregular.

Selectors are of the forms that shop layouts need:

* compound parts: ``tag``, ``.class``, ``[attr]``, ``[attr='v']``,
  ``[attr*='v']``, ``:not(.class)``, combined freely (``span.a.b[x='y']``);
* the descendant combinator (a space).

Anything else raises ``ValueError`` when the selector is compiled.
"""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right
from collections.abc import Iterable
from functools import lru_cache
from html import unescape
from html.parser import HTMLParser

VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
RAW_TEXT_TAGS = frozenset(("script", "style"))
# A start tag with quoted attributes only, an end tag, a plain comment or a document type.
REGULAR_TAG = re.compile(
    r"""<(?: ([a-zA-Z][a-zA-Z0-9:-]*) ((?:\s+[^\s"'<>/=]+(?:="[^"]*")?)*) \s* (/?)>
          | /([a-zA-Z][a-zA-Z0-9:-]*)\s*>
          | !--[^<>-]*-->
          | !(?:DOCTYPE|doctype)\s[^<>\[\]]*> )""",
    re.VERBOSE,
)
ATTRIBUTE = re.compile(r"""([^\s"'<>/=]+)(?:="([^"]*)")?""")
RAW_TEXT_ENDS = {tag: re.compile(f"</{tag}>", re.IGNORECASE) for tag in RAW_TEXT_TAGS}


class Element:
    """An element of a page: what it holds are the elements up to ``last`` and the texts up to ``last_text``."""

    __slots__ = ("tag", "attrs", "classes", "parent", "at", "last", "first_text", "last_text", "own_text")

    def __init__(self, tag: str, attrs: dict[str, str], parent: Element | None, at: int, first_text: int):
        self.tag, self.attrs, self.parent = tag, attrs, parent
        self.classes = dict.fromkeys(attrs["class"].split()) if "class" in attrs else ()
        self.at = self.last = at
        self.first_text = self.last_text = first_text
        self.own_text: str | None = None


class SelectorSet:
    """Selectors that are looked for together, found by a class, tag or attribute that each needs."""

    def __init__(self, selectors: Iterable[str]):
        self.by_class: dict[str, list] = {}
        self.by_tag: dict[str, list] = {}
        self.by_attribute: dict[str, list] = {}
        for selector in dict.fromkeys(selectors):
            compiled = compile_selector(selector)
            end = compiled[-1]
            if end.classes:
                index, key = self.by_class, end.classes[0]
            elif end.tag:
                index, key = self.by_tag, end.tag
            elif end.attrs:
                index, key = self.by_attribute, end.attrs[0][0]
            else:
                raise ValueError(f"selector {selector!r} needs a tag, class or attribute at its end")
            index.setdefault(key, []).append((selector, compiled))

    def matching(self, element: Element) -> list[str]:
        candidates = self.by_tag.get(element.tag, ())
        for name in element.classes:
            if name in self.by_class:
                candidates = [*candidates, *self.by_class[name]]
        if self.by_attribute:
            for name in self.by_attribute.keys() & element.attrs.keys():
                candidates = [*candidates, *self.by_attribute[name]]
        return [selector for selector, compiled in candidates if _matches(element, compiled)]


class Page(HTMLParser):
    """A parsed page and where its elements match the given selectors."""

    def __init__(self, markup: str | None, selectors: SelectorSet):
        super().__init__(convert_charrefs=True)
        self._selectors = selectors
        self._start()
        if not self._read_regular(markup or ""):
            self._start()
            self.feed(markup)
            self.close()
        self._end(0)

    def _start(self) -> None:
        self.root = Element("#document", {}, None, 0, 0)
        self._open, self._texts, self._count = [self.root], [], 1
        self._found: dict[str, tuple[list[int], list[Element]]] = {}

    def _read_regular(self, markup: str) -> bool:
        """Read the page tag by tag; False as soon as something isn't regular."""
        at = 0
        while (opening := markup.find("<", at)) >= 0:
            tag = REGULAR_TAG.match(markup, opening)
            if tag is None:
                return False
            if opening > at:
                text = markup[at:opening]
                self.handle_data(unescape(text) if "&" in text else text)
            at = tag.end()
            name, attributes, closed, ended = tag.groups()
            if name:
                name = name.lower()
                values = [(k.lower(), unescape(v) if "&" in v else v) for k, v in ATTRIBUTE.findall(attributes)] if attributes else ()
                if closed:
                    self.handle_startendtag(name, values)
                    continue
                self.handle_starttag(name, values)
                if name in RAW_TEXT_TAGS:
                    end = RAW_TEXT_ENDS[name].search(markup, at)
                    if end is None:
                        return False
                    if end.start() > at:
                        self.handle_data(markup[at : end.start()])
                    at = end.start()
            elif ended:
                self.handle_endtag(ended.lower())
        if at < len(markup):
            self.handle_data(unescape(markup[at:]))
        return True

    def _end(self, depth: int) -> None:
        for element in self._open[depth:]:
            element.last, element.last_text = self._count - 1, len(self._texts)
        del self._open[depth:]

    def _add(self, tag: str, attrs: list) -> Element:
        element = Element(tag, {k: v or "" for k, v in attrs}, self._open[-1], self._count, len(self._texts))
        self._count += 1
        for selector in self._selectors.matching(element):
            places, elements = self._found.setdefault(selector, ([], []))
            places.append(element.at)
            elements.append(element)
        return element

    def handle_starttag(self, tag, attrs):
        element = self._add(tag, attrs)
        if tag not in VOID_TAGS:
            self._open.append(element)

    def handle_startendtag(self, tag, attrs):
        self._add(tag, attrs)

    def handle_endtag(self, tag):
        for depth in range(len(self._open) - 1, 0, -1):
            if self._open[depth].tag == tag:
                self._end(depth)
                return

    def handle_data(self, data):
        element = self._open[-1]
        if element.own_text is None:
            element.own_text = data
        if element.tag not in RAW_TEXT_TAGS:
            self._texts.append(data)

    def select(self, selector: str, within: Element | None = None) -> list[Element]:
        """Elements below ``within`` that match one of the page's selectors, in page order."""
        places, elements = self._found.get(selector, ((), ()))
        if within is None:
            return list(elements)
        return elements[bisect_right(places, within.at) : bisect_left(places, within.last + 1)]

    def text(self, element: Element) -> str:
        """All text below the element, joined (script and style contents left out)."""
        return "".join(self._texts[element.first_text : element.last_text])


# ---- selectors ---------------------------------------------------------------

_PART = re.compile(
    r"""(?P<tag>^[a-zA-Z][a-zA-Z0-9-]*)
      | \.(?P<cls>[a-zA-Z0-9_-]+)
      | \[(?P<attr>[a-zA-Z_:][a-zA-Z0-9_:.-]*)\s*(?:(?P<op>\*?=)\s*(?P<q>['"])(?P<val>.*?)(?P=q))?\s*\]
      | :not\(\.(?P<notcls>[a-zA-Z0-9_-]+)\)
    """,
    re.VERBOSE,
)


class _Compound:
    __slots__ = ("tag", "classes", "attrs", "not_classes")

    def __init__(self):
        self.tag: str | None = None
        self.classes: list[str] = []
        self.attrs: list[tuple[str, str | None, str | None]] = []
        self.not_classes: list[str] = []

    def matches(self, e: Element) -> bool:
        if self.tag is not None and e.tag != self.tag:
            return False
        for c in self.classes:
            if c not in e.classes:
                return False
        for c in self.not_classes:
            if c in e.classes:
                return False
        for name, op, val in self.attrs:
            have = e.attrs.get(name)
            if have is None:
                return False
            if op == "=" and have != val:
                return False
            if op == "*=" and (not val or val not in have):
                return False
        return True


def _compile_compound(text: str) -> _Compound:
    comp = _Compound()
    pos = 0
    while pos < len(text):
        m = _PART.match(text, pos)
        if not m or m.end() == pos:
            raise ValueError(f"unsupported selector part: {text[pos:]!r}")
        if m.group("tag"):
            comp.tag = m.group("tag").lower()
        elif m.group("cls"):
            comp.classes.append(m.group("cls"))
        elif m.group("attr"):
            comp.attrs.append((m.group("attr").lower(), m.group("op"), m.group("val")))
        elif m.group("notcls"):
            comp.not_classes.append(m.group("notcls"))
        pos = m.end()
    return comp


@lru_cache(maxsize=256)
def compile_selector(selector: str) -> tuple[_Compound, ...]:
    parts = re.findall(r"(?:[^\s\[]|\[[^\]]*\])+", selector.strip())
    if not parts:
        raise ValueError("empty selector")
    return tuple(_compile_compound(p) for p in parts)


def _matches(e: Element, compiled: tuple[_Compound, ...]) -> bool:
    if not compiled[-1].matches(e):
        return False
    i = len(compiled) - 2
    node = e.parent
    while i >= 0 and node is not None:
        if compiled[i].matches(node):
            i -= 1
        node = node.parent
    return i < 0
