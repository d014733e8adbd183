"""Main text of web pages by belief propagation on the tree of their elements.

Each element is main text or not. How likely that is depends on its tag, its
class and id names, its share of linked text and its length, and on what its
parent is. The tables for both are counted on labelled pages. Messages from the
leaves to the root and back give each element's exact marginal probability.
"""

from __future__ import annotations

import html
import math
import re
from collections import Counter, defaultdict
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame

from photospark.llm.labelled_pages import PAGES
from photospark.session import ship_package

#: The start of a comment or declaration, or a tag as far as no quoted value holds a ">".
_MARKUP = re.compile(r"""<(?:!--|[!?]|(/?)([a-zA-Z][^\s/>]*+)((?:[^>"']++|"[^">]*+"|'[^'>]*+')*+)(>?))""")
_STOP = re.compile("""[>"']""")
#: Elements without content of their own.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose content is no text of the page.
HIDDEN = frozenset("script style noscript template svg iframe object select textarea button title canvas audio video".split())
_RAW = frozenset("script style textarea title iframe noscript".split())
_HEAD_END = re.compile(r"</head\b|<body\b", re.I)
#: Elements within a line; all others start a new block.
INLINE = frozenset("a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike "
                   "strong sub sup time tt u var wbr".split())
#: An open element of the first kind ends when one of the others starts.
_ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"}, "td": {"td", "th", "tr"},
         "th": {"td", "th", "tr"}, "option": {"option"}}
#: Parts of class, id and role names that tell what an element is for.
NAME_HINTS = {
    "main": "article content main post entry story text body",
    "frame": "nav menu sidebar aside footer header breadcrumb widget related share social toolbar pagination tags meta",
    "notice": "ad ads advert advertisement sponsor sponsored promo banner cookie notice consent popup modal newsletter subscribe alert",
    "talk": "comment comments reply replies discussion disqus respond",
    "form": "form search login signup register",
}
_HINT = {word: kind for kind, words in NAME_HINTS.items() for word in words.split()}
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_LABEL = re.compile(r'data-main="([01])"')


class _Element:
    __slots__ = ("tag", "attributes", "parent", "length", "linked")

    def __init__(self, tag, attributes, parent):
        self.tag, self.attributes, self.parent, self.length, self.linked = tag, attributes, parent, 0, 0


class _Markup:
    """Finds the markup of a page, in time that grows with its length only."""

    def __init__(self, page: str):
        self.page = page
        self.unclosed: set[int] = set()

    def _tag_end(self, start: int) -> int:
        """Where the tag with attributes from ``start`` ends: at the first ">" outside of quotes, else at the first one."""
        page, at, opened = self.page, start, []
        while stop := _STOP.search(page, at):
            if stop[0] == ">":
                return stop.start()
            if stop.start() in self.unclosed:
                break
            opened.append(stop.start())
            at = page.find(stop[0], stop.end()) + 1
            if not at:
                break
        self.unclosed.update(opened)
        return page.find(">", start)

    def after(self, at: int) -> tuple[int, int, str, str, str] | None:
        """(start, end, slash of an end tag, tag, attributes) of the next markup; comments have no tag."""
        page = self.page
        m = _MARKUP.search(page, at)
        if m is None:
            return None
        if m[4]:
            return m.start(), m.end(), m[1], m[2].lower(), m[3]
        start = m.start()
        if page.startswith("<!--", start):
            end = page.find("-->", start + 4)
            return start, end + 3 if end >= 0 else len(page), "", "", ""
        if not m[2]:
            if (end := page.find(">", start)) >= 0:
                return start, end + 1, "", "", ""
        elif (end := self._tag_end(m.end(2))) >= 0:
            return start, end + 1, m[1], m[2].lower(), page[m.end(2):end]
        start = page.find("<!--", start)  # no other markup can end
        return (start, len(page), "", "", "") if start >= 0 else None


def parse(page: str) -> tuple[list[_Element], list[tuple[int, str]]]:
    """The elements in page order, parents first, and (element, text) pieces; hidden content is left out."""
    elements, pieces, open_ = [_Element("html", "", -1)], [], [0]
    at, links = 0, 0
    depths: dict[str, list[int]] = defaultdict(list)  # of the open elements, by tag
    page_names = []

    def add(text):
        if text:
            text = html.unescape(text) if "&" in text else text
            pieces.append((open_[-1], text))
            size = len(text.strip())
            elements[open_[-1]].length += size
            if links:
                elements[open_[-1]].linked += size

    def close(depth):
        nonlocal links
        for i in open_[depth:]:
            links -= elements[i].tag == "a"
            depths[elements[i].tag].pop()
        block = any(elements[i].tag not in INLINE for i in open_[depth:])
        del open_[depth:]
        if block:
            pieces.append((open_[-1], " "))

    def nearest(tags):
        return max((depths[t][-1] for t in tags if depths[t]), default=0)

    skip, head_end, head_known = None, 0, 0
    markup = _Markup(page)
    while found := markup.after(at):
        start, end, slash, tag, attributes = found
        if skip is None:
            add(page[at:start])
        at = end
        if not tag:
            continue
        if skip is not None:
            if tag == skip[0]:
                skip = (tag, skip[1] + (-1 if slash else 1)) if skip[1] > 1 or not slash else None
            continue
        if slash:
            if depths[tag]:
                close(depths[tag][-1])
            continue
        if tag == "head":
            # All that may stand in a head is hidden or void, so its own end, which may be left out, doesn't matter.
            if at > head_known:
                end = _HEAD_END.search(page, at)
                head_end, head_known = (end.start(), end.start()) if end else (0, len(page))
            continue
        if tag in HIDDEN:
            if tag in _RAW:
                last = re.compile(rf"</{tag}\b", re.I).search(page, at)
                end = page.find(">", last.end()) + 1 if last else 0
                if at < head_end and (not end or tag == "title" and last.start() > head_end):
                    at = head_end  # left open in the head
                else:
                    at = end or len(page)
            elif not attributes.endswith("/"):
                skip = (tag, 1)
            continue
        if tag in VOID:
            pieces.append((open_[-1], " " if tag in ("br", "hr") else ""))
            continue
        if tag in ("html", "body"):
            page_names.append(attributes)
            continue
        if tag not in INLINE:
            ends = nearest(["p"])
            if not ends and tag in _ENDS:
                ends = nearest([t for t, starts in _ENDS.items() if tag in starts])
                if ends < nearest(["ul", "ol", "dl", "table"]):
                    ends = 0
            if ends:
                close(ends)
            pieces.append((open_[-1], " "))
        elements.append(_Element(tag, attributes, open_[-1]))
        depths[tag].append(len(open_))
        open_.append(len(elements) - 1)
        links += tag == "a"
    if skip is None:
        add(page[at:])
    elements[0].attributes = "".join(page_names)
    for element in reversed(elements[1:]):
        elements[element.parent].length += element.length
        elements[element.parent].linked += element.linked
    return elements, pieces


def _signs(element: _Element) -> tuple[str, ...]:
    """What is seen of an element."""
    kinds = set()
    if element.attributes:
        for names in _NAMES.findall(element.attributes):
            for word in re.split(r"[^a-z]+", "".join(names).lower()):
                if word in _HINT:
                    kinds.add(_HINT[word])
    size = element.length
    return ("tag " + element.tag, *(f"name {k}" for k in kinds),
            f"linked {min(3, 4 * element.linked // size) if size else 0}", "long" if size > 24 else "short" if size else "empty")


class MainTextModel:
    """Conditional tables of the tree model, as log weights for [other, main]."""

    def __init__(self, pages=PAGES):
        signs: list[Counter] = [Counter(), Counter()]
        steps, totals = [[1.0, 1.0], [1.0, 1.0]], [0, 0]
        for page in pages:
            elements, _ = parse(page)
            state: list[int] = []
            for element in elements:
                label = _LABEL.search(element.attributes)
                state.append(int(label[1]) if label else state[element.parent] if state else 0)
                totals[state[-1]] += 1
                signs[state[-1]].update(_signs(element))
                if element.parent >= 0:
                    steps[state[element.parent]][state[-1]] += 1
        self.signs = {s: tuple(math.log((signs[k][s] + 0.03) / (totals[k] + 0.06)) for k in (0, 1)) for s in signs[0] | signs[1]}
        self.steps = [[p / sum(row) for p in row] for row in steps]
        self._seen = lru_cache(100_000)(self._weights)

    def _weights(self, signs: tuple[str, ...]) -> tuple[float, float]:
        known = [self.signs[s] for s in signs if s in self.signs]
        low, high = sum(k[0] for k in known), sum(k[1] for k in known)
        top = max(low, high)
        return math.exp(low - top), math.exp(high - top)

    def marginals(self, elements: list[_Element]) -> list[float]:
        """Probability of being main text for each element, by sum-product."""
        (a, b), (c, d) = self.steps
        belief = [list(self._seen(_signs(e))) for e in elements]
        belief[0][1] *= 0.5
        up = [(1.0, 1.0)] * len(elements)
        for i in range(len(elements) - 1, 0, -1):
            x, y = belief[i]
            total = x + y
            up[i] = ((a * x + b * y) / total, (c * x + d * y) / total)
            parent = belief[elements[i].parent]
            parent[0] *= up[i][0]
            parent[1] *= up[i][1]
            total = parent[0] + parent[1]
            parent[0] /= total
            parent[1] /= total
        out = [belief[0][1] / (belief[0][0] + belief[0][1])]
        for i in range(1, len(elements)):
            p = out[elements[i].parent]
            x, y = (1 - p) / max(up[i][0], 1e-300), p / max(up[i][1], 1e-300)
            low, high = belief[i][0] * (a * x + c * y), belief[i][1] * (b * x + d * y)
            out.append(high / (low + high))
        return out

    def main_text(self, page: str | None) -> str:
        """The main text: white space becomes one space, blocks are joined by one."""
        if not page:
            return ""
        elements, pieces = parse(page)
        main = self.marginals(elements)
        return " ".join("".join(text if main[i] >= 0.5 else " " for i, text in pieces).split())


def extract_main_text(pages: DataFrame) -> DataFrame:
    """(page_id, url, text, n_chars) for every row of ``pages`` (page_id, url, html).

    The whole page is read. A null or empty page, or one without main text, has
    an empty text. ``n_chars`` counts code points.
    """
    ship_package(pages.sparkSession)

    def run(batches):
        model = MainTextModel()
        for batch in batches:
            texts = [model.main_text(page) for page in batch.column(2).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())],
                ["page_id", "url", "text", "n_chars"])
    return pages.select("page_id", "url", "html").mapInArrow(run, "page_id long, url string, text string, n_chars long")


def page_texts(spark, sf_dir: str) -> DataFrame:
    """The main text of every page."""
    return extract_main_text(spark.read.parquet(f"{sf_dir}/pages.parquet"))
