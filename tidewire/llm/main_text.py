"""Main text of web pages, by a graphical model on the tree of elements.

Each element is in one of three states: boilerplate, article, or a wrapper around
both. How well a state fits an element depends on its tag, its class, id and role
words, and the amount of text and links in it; how well it fits its parent's state
depends on the pair. Sum-product message passing, once up and once down the tree,
gives the exact probability of each state, and the text of elements that are
probably article is kept. All potentials are counted from labelled pages.
"""

from __future__ import annotations

import html
import re
from collections import Counter, defaultdict
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tidewire.llm.common import map_arrow, read_table
from tidewire.llm.labelled_pages import labelled_pages

BOILERPLATE, ARTICLE, WRAPPER = range(3)

_MARKUP = re.compile(r"""<!--.*?(?:-->|\Z)|<(?P<close>/?)(?P<tag>[a-zA-Z][^\s/>]*)(?P<attributes>(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+)>|<[!?/a-zA-Z][^>]*(?:>|\Z)""", re.DOTALL)
_ATTRIBUTE = re.compile(r"""\b(class|id|role|data-main)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.IGNORECASE)
_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose content is no markup; all but ``textarea`` show nothing on the page.
RAW = frozenset("script style noscript template textarea title iframe svg".split())
#: Elements that are part of the running text of the block around them.
INLINE = frozenset(
    "a abbr b bdi bdo big cite code data del dfn em font i ins kbd mark q s samp small span strike strong sub sup time tt u var".split()
)
#: A start tag ends an open element of these kinds.
_LIST = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
_SCOPE = {"li": {"ul", "ol"}, "dt": {"dl"}, "dd": {"dl"}, "tr": {"table"}, "td": {"tr", "table"}, "th": {"tr", "table"}, "option": {"select"}}


class Element:
    """A block element: its words, its share of text, and its place in the tree."""

    __slots__ = ("tag", "parent", "words", "mark", "chars", "linked")

    def __init__(self, tag: str, parent: int, words: tuple[str, ...], mark: str | None):
        self.tag, self.parent, self.words, self.mark = tag, parent, words, mark
        self.chars = self.linked = 0


def parse(page: str) -> tuple[list[Element], list[tuple[int, str]]]:
    """Block elements, parents first, and the page's text as runs (element, text).

    Markup that is broken or cut off is read as browsers do: open elements end with
    their parent, and unmatched end tags are ignored. A line break and the edges
    of a block separate runs; inline tags don't.
    """
    elements, runs = [Element("html", -1, (), None)], []
    open_tags: list[tuple[str, int]] = [("html", 0)]
    #: Depths at which each tag, and any block, is open, so that no end tag has to search for its start.
    depths: defaultdict[str, list[int]] = defaultdict(list)
    blocks: list[int] = []
    links, at, end = 0, 0, len(page)

    def open_tag(tag: str, element: int) -> None:
        depths[tag].append(len(open_tags))
        if tag not in INLINE:
            blocks.append(len(open_tags))
        open_tags.append((tag, element))

    def deepest(tags) -> int:
        return max((depths[tag][-1] for tag in tags if depths[tag]), default=0)

    def text(piece: str) -> None:
        if piece:
            block = open_tags[-1][1]
            runs.append((block, piece))
            elements[block].chars += (size := len(piece.strip()))
            elements[block].linked += size if links else 0

    def close(index: int) -> None:
        nonlocal links
        links -= sum(tag == "a" for tag, _ in open_tags[index:])
        if any(tag not in INLINE for tag, _ in open_tags[index:]):
            runs.append((-1, " "))
        for tag, _ in reversed(open_tags[index:]):
            depths[tag].pop()
            if tag not in INLINE:
                blocks.pop()
        del open_tags[index:]

    while at < end:
        found = _MARKUP.search(page, at)
        if not found:
            text(page[at:])
            break
        text(page[at : found.start()])
        at = found.end()
        if not found["tag"]:
            continue
        tag = found["tag"].lower()
        if found["close"]:
            start = deepest([tag])
            if start and (tag not in INLINE or not blocks or start > blocks[-1]):
                close(start)
            continue
        if tag in RAW:
            stop = re.compile(f"</{re.escape(tag)}[^>]*>", re.IGNORECASE).search(page, at)
            at = stop.end() if stop else end
            runs.append((-1, " "))
            continue
        if tag in VOID:
            runs.append((-1, " " if tag in ("br", "hr") else ""))
            continue
        if tag in INLINE:
            open_tag(tag, open_tags[-1][1])
            links += tag == "a"
            continue
        ended = deepest({"p", *_LIST.get(tag, ())})
        limit = deepest(_SCOPE[tag]) if tag in _SCOPE else blocks[-1] if blocks else 0
        if ended and ended >= limit:
            close(ended)
        values = {name.lower(): a or b or c for name, a, b, c in _ATTRIBUTE.findall(found["attributes"])}
        words = {w.lower() for name in ("class", "id", "role") for w in _WORD.findall(values.get(name, ""))}
        runs.append((-1, " "))
        elements.append(Element(tag, open_tags[-1][1], tuple(sorted(words)), values.get("data-main")))
        open_tag(tag, len(elements) - 1)
    return elements, runs


def _features(elements: list[Element]) -> list[list[str]]:
    """Words that describe each element: tag, attribute words, text length and link share."""
    chars, linked = [e.chars for e in elements], [e.linked for e in elements]
    for i in range(len(elements) - 1, 0, -1):
        chars[elements[i].parent] += chars[i]
        linked[elements[i].parent] += linked[i]
    return [
        [f"<{e.tag}>", *e.words, f"length {min(n.bit_length() // 3, 3)}", f"links {4 * part // n if n else 0}"]
        for e, n, part in zip(elements, chars, linked)
    ]


def _states(elements: list[Element]) -> list[int]:
    """The labelled state of each element."""
    marks: list[str | None] = []
    wraps = set()
    for i, e in enumerate(elements):
        marks.append(e.mark or (marks[e.parent] if e.parent >= 0 else None))
        if e.mark == "1":
            while (i := elements[i].parent) >= 0:
                wraps.add(i)
    return [ARTICLE if m == "1" else WRAPPER if i in wraps else BOILERPLATE for i, m in enumerate(marks)]


class PageModel:
    """Log potentials of elements and of parent-child pairs, counted from labelled pages."""

    def __init__(self, pages: list[str], smoothing: float = 0.5):
        seen = [Counter() for _ in range(3)]
        totals, pairs = np.full(3, smoothing), np.full((3, 3), smoothing)
        for page in pages:
            elements, _ = parse(page)
            states = _states(elements)
            for e, state, words in zip(elements, states, _features(elements)):
                totals[state] += 1
                seen[state].update(words)
                if e.parent >= 0:
                    pairs[states[e.parent], state] += 1
        self.pairs = pairs / pairs.sum(axis=1, keepdims=True)
        words = set().union(*seen)
        share = {w: np.array([(c[w] + smoothing) / (t + 2 * smoothing) for c, t in zip(seen, totals)]) for w in words}
        #: Evidence of a word, relative to its average, so that unknown words say nothing.
        self.evidence = {w: tuple(p / p.mean()) for w, p in share.items()}

    def article_chances(self, elements: list[Element]) -> list[float]:
        """The probability of each element to be part of the article."""
        fit = []
        for words in _features(elements):
            a = b = c = 1.0
            for word in words:
                if word in self.evidence:
                    x, y, z = self.evidence[word]
                    a, b, c = a * x, b * y, c * z
            total = a + b + c
            fit.append((a / total, b / total, c / total))
        pairs = self.pairs.tolist()
        up, messages = [list(f) for f in fit], [(1.0, 1.0, 1.0)] * len(elements)
        for i in range(len(elements) - 1, 0, -1):
            own, parent = up[i], up[elements[i].parent]
            sent = [p[0] * own[0] + p[1] * own[1] + p[2] * own[2] for p in pairs]
            total = sum(sent)
            messages[i] = (sent[0] / total, sent[1] / total, sent[2] / total)
            for k in range(3):
                parent[k] *= messages[i][k]
            total = sum(parent)
            parent[:] = [x / total for x in parent]
        belief = [up[0]]
        for i in range(1, len(elements)):
            above = [x / max(m, 1e-300) for x, m in zip(belief[elements[i].parent], messages[i])]
            own = [up[i][k] * sum(above[j] * pairs[j][k] for j in range(3)) for k in range(3)]
            total = sum(own)
            belief.append([x / total for x in own])
        return [b[ARTICLE] / sum(b) for b in belief]

    def extract(self, page: str | None) -> str:
        """The main text, with white space and the edges of blocks as single spaces."""
        elements, runs = parse(page or "")
        chances = self.article_chances(elements)
        kept = "".join(piece for block, piece in runs if block < 0 or chances[block] > 0.5)
        return " ".join(html.unescape(kept).split())


def _extract(batches, model: PageModel):
    for batch in batches:
        texts = [model.extract(page) for page in batch["html"].to_pylist()]
        columns = [batch["page_id"], batch["url"], pa.array(texts, pa.string()), pa.array([len(t) for t in texts], pa.int64())]
        yield pa.RecordBatch.from_arrays(columns, ["page_id", "url", "text", "n_chars"])


def extract_main_text(pages: DataFrame, labelled: list[str] | None = None) -> DataFrame:
    """Extract the article of each page.

    ``pages`` needs ``page_id`` (long), ``url`` and ``html``; other columns are
    ignored. Returns ``page_id``, ``url``, ``text`` and ``n_chars``, with an empty text
    for null, empty and article-free pages. ``labelled`` pages carry ``data-main``
    marks (see ``labelled_pages``) and replace the built-in ones.
    """
    model = PageModel(labelled or labelled_pages())
    return map_arrow(pages.select("page_id", "url", "html"), partial(_extract, model=model), "page_id long, url string, text string, n_chars long")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of all pages."""
    return extract_main_text(read_table(spark, folder, "pages"))
