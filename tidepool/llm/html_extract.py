"""Main text of web pages by belief propagation on the DOM tree.

Every element is either boilerplate, with all that it holds, or may hold content. A tree-structured model scores an element's
state from its features (tag, names in its attributes, share of linked text) and from its
parent's state. Messages passed up and down the tree give every element's probability of
being content given the whole page; the text of likely content is kept. The model's factors
are counts from labelled pages.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html import unescape
from math import exp, log, log1p

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidepool.llm.frames import add_in_python

#: A comment, a tag or a declaration. A quote opens a value only after "=", and only if a blank or the tag's end follows its
#: closing quote; so neither stray nor missing quotes hide text. Possessive repeats read every character once.
_MARKUP = re.compile(r"""<!--.*?(?:-->|\Z)|<(/?)([A-Za-z][^\s/<>]*+)((?:[^<>=]++|=\s*+(?:"[^"]*+"(?=[\s/>])|'[^']*+'(?=[\s/>])|[^\s<>]*+))*+)"""
                     r"""(?:>|(?=<)|\Z)|<[!?/][^>]*+(?:>|\Z)""", re.S)
_ATTRIBUTE = re.compile(r"""([A-Za-z-]+)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""")
_NAME = re.compile(r"[a-z]+")

RAW = {"script", "style", "textarea", "title", "noscript", "iframe", "template", "svg", "math", "canvas", "object"}
UNREAD = RAW | {"head", "form", "button", "select", "option", "input", "nav", "dialog", "menu"}  # never part of the article
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
INLINE = {"a", "abbr", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i", "ins", "kbd",
          "label", "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var",
          "img", "wbr", "br"}
#: An opening tag that ends an open element of the listed kinds.
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"},
        "body": {"head"}}


#: Without text or telling names these only wrap other elements, and share the state of what they stand in.
WRAPPERS = {"body", "div", "section", "p", "table", "tbody", "tr", "td", "center", "span"}
#: Tags that sites use for anything; they count as one.
PLAIN = {"html", "body", "div", "section", "p", "table", "tbody", "tr", "td", "ul", "ol", "li", "span", "center", "h3", "h4"}


class Element:
    """A block element, or an inline one with names, and what its features are made of."""

    __slots__ = ("tag", "names", "parent", "label", "chars", "linked", "inline")

    def __init__(self, tag: str, attributes: str, parent: int, inline: bool = False):
        self.tag, self.parent, self.chars, self.linked, self.label, self.inline = tag, parent, 0, 0, None, inline
        self.names: set[str] = set()
        for name, value in _ATTRIBUTE.findall(attributes) if attributes else ():
            if name.lower() in ("class", "id", "role"):
                self.names.update(_NAME.findall(value.lower()))
            elif name.lower() == "data-content":
                self.label = value.strip("\"'") == "1"


def parse(html: str) -> tuple[list[Element], list[list[tuple[int, str]]]]:
    """The elements in page order, and the blocks of text, each a list of ``(element, piece of text)``.

    Inline markup is dropped within its block, but elements with a class, id or role are told apart, and ``<br>`` is
    white space. Unclosed and stray tags are tolerated: an element ends with its parent, and a new block ends an open
    paragraph.
    """
    root = Element("html", "", -1)
    elements, blocks = [root], []
    open_at, inline_at, pieces, links, at = [0], [], [], 0, 0
    end, unclosed = len(html), set()
    opened: Counter = Counter()  # block elements in open_at after the root, and inline ones in inline_at, by tag

    def leave(stack: list[int]) -> str:
        tag = elements[stack.pop()].tag
        opened[tag] -= 1
        return tag

    def close(stack: list[int], tag: str) -> None:
        """End the innermost open element with this tag, and what is open inside it."""
        while opened[tag] and leave(stack) != tag:
            pass

    def flush() -> None:
        if pieces:
            blocks.append(pieces.copy())
        pieces.clear()
        while inline_at:
            leave(inline_at)

    def add(text: str) -> None:
        if text:
            pieces.append((inline_at[-1] if inline_at else open_at[-1], text))
            size = len(text) - text.count(" ")
            element = elements[open_at[-1]]
            element.chars += size
            element.linked += size if links else 0

    while at < end:
        found = _MARKUP.search(html, at)
        if not found:
            add(html[at:])
            break
        add(html[at:found.start()])
        at = found.end()
        if not found[2]:
            continue
        tag, closing = found[2].lower(), bool(found[1])
        if tag in RAW and not closing:
            ending = None if tag in unclosed else re.compile(rf"</{re.escape(tag)}\s*>", re.I).search(html, at)
            if not ending:
                unclosed.add(tag)
            if not found[3].endswith("/"):
                at = ending.end() if ending else end if tag in ("script", "style", "textarea", "title") else at
            continue
        if tag in INLINE:
            if tag == "br":
                pieces.append((open_at[-1], " "))
            elif tag == "a":
                links = 0 if closing else 1
            if closing:
                close(inline_at, tag)
            elif tag not in VOID:
                above = inline_at[-1] if inline_at else open_at[-1]
                elements.append(Element(tag, found[3], above, inline=True))
                inline_at.append(len(elements) - 1)
                opened[tag] += 1
            continue
        flush()
        links = 0
        if closing:
            close(open_at, tag)
            continue
        if elements[open_at[-1]].tag == "p":
            leave(open_at)
        while len(open_at) > 1 and elements[open_at[-1]].tag in ENDS.get(tag, ()):
            leave(open_at)
        elements.append(Element(tag, found[3], open_at[-1]))
        if tag not in VOID and tag != "html":
            open_at.append(len(elements) - 1)
            opened[tag] += 1
    flush()
    return elements, blocks


def heads(elements: list[Element], known: dict[str, float] | None = None) -> list[int]:
    """The element whose state each one has: its own, or for mere wrappers that of the element around it.

    Names outside the model ``known`` tell nothing.
    """
    found = [0]
    for k, e in enumerate(elements[1:], 1):
        named = any(known is None or f"name={n}" in known for n in e.names)
        wraps = e.inline or (e.tag in WRAPPERS and not e.chars)
        found.append(found[e.parent] if wraps and not named else k)
    return found


def features(element: Element) -> list[str]:
    if element.inline:
        return ["name=" + n for n in element.names]
    found = ["tag=" + ("block" if element.tag in PLAIN else element.tag), *["name=" + n for n in element.names]]
    if element.chars:
        found.append(f"linked={4 * element.linked // element.chars}")
    return found


def count_factors(html: str, counts: Counter) -> None:
    """Add a labelled page's feature and parent-child counts.

    ``data-content="1"`` or ``"0"`` on an element labels it and all below it up to the next label.
    """
    elements, _ = parse(html)
    for element, head in zip(elements, heads(elements)):
        above = elements[element.parent].label if element.parent >= 0 else None
        if element.label is None:
            element.label = above
        if element.label is None or element is not elements[head]:
            continue
        state = int(element.label)
        counts["state", state] += 1
        if above is not None:
            counts["move", int(above), state] += 1
        for f in features(element):
            counts[f, state] += 1


def train(pages: DataFrame, html: str = "html") -> dict[str, float]:
    """Factors of the model from labelled pages: log odds of features, and of moves from parent to child.

    Counts are added up by Spark; the driver gets one row a feature.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter = Counter()
        for batch in batches:
            for page in batch.column(0).to_pylist():
                count_factors(page or "", seen)
        yield pa.RecordBatch.from_arrays([pa.array([" ".join(map(str, k)) for k in seen], pa.string()),
                                          pa.array(list(seen.values()), pa.int64())], names=["factor", "n"])

    rows = (pages.select(F.col(f"`{html}`").cast("string")).mapInArrow(count, "factor string, n long")
            .groupBy("factor").agg(F.sum("n").alias("n")).collect())
    return factors({r["factor"]: r["n"] for r in rows})


def factors(n: dict[str, int]) -> dict[str, float]:
    model = {}
    total = [n.get(f"state {s}", 0) + 2 for s in (0, 1)]
    for key in n:
        name = key.rsplit(" ", 1)[0]
        if "=" in name:
            model[name] = log((n.get(f"{name} 1", 0) + 0.5) / total[1]) - log((n.get(f"{name} 0", 0) + 0.5) / total[0])
    for above in (0, 1):
        moves = [n.get(f"move {above} {s}", 0) + 0.5 for s in (0, 1)]
        for s in (0, 1):
            model[f"move {above} {s}"] = log(moves[s] / sum(moves))
    return model


def _add(a: float, b: float) -> float:
    """log(exp(a) + exp(b))"""
    return max(a, b) + log1p(exp(-abs(a - b)))


def content_odds(elements: list[Element], model: dict[str, float]) -> list[float]:
    """Log odds of every element being content, by one pass of messages up the tree and one down.

    Elements that can't be read as text are boilerplate for certain, with all below them.
    """
    move = [[model[f"move {a} {s}"] for s in (0, 1)] for a in (0, 1)]
    head = heads(elements, model)
    own = [-50.0 if e.tag in UNREAD else sum(model.get(f, 0.0) for f in features(e)) for e in elements]
    own[0] = 50.0  # the page itself
    up, gathered = [0.0] * len(elements), list(own)
    for k in range(len(elements) - 1, 0, -1):  # children follow their parents
        if own[k] <= -40 or head[k] != k:
            continue  # a form or menu says nothing about what it stands in
        up[k] = _add(move[1][0], move[1][1] + gathered[k]) - _add(move[0][0], move[0][1] + gathered[k])
        gathered[head[elements[k].parent]] += up[k]
    odds = list(gathered)
    for k in range(1, len(elements)):
        if head[k] != k:
            odds[k] = odds[head[k]]
            continue
        parent = head[elements[k].parent]
        above = odds[parent] - up[k]  # what the parent knows without this child
        odds[k] = gathered[k] + _add(move[0][1], move[1][1] + above) - _add(move[0][0], move[1][0] + above)
        if odds[parent] <= -40 and own[parent] <= -40:
            own[k], odds[k] = -50.0, -50.0
    return odds


def main_text(html: str | None, model: dict[str, float], certainty: float = 0.8) -> str:
    """The text of all elements that aren't boilerplate with a probability of ``certainty``."""
    if not html:
        return ""
    elements, blocks = parse(html)
    odds = content_odds(elements, model)
    least = log(1 / certainty - 1)
    texts = (" ".join(unescape("".join(text for element, text in block if odds[element] > least)).split()) for block in blocks)
    return " ".join(filter(None, texts))


def extract(pages: DataFrame, model: dict[str, float], html: str = "html", text: str = "text") -> DataFrame:
    """``pages`` without its html plus the main ``text`` and its length ``n_chars``.

    White space within a block becomes one space, as do the borders between blocks. A null
    or empty page, or one without content, has an empty text.
    """
    def run(pages: pa.Array) -> list[pa.Array]:
        texts = [main_text(p.decode("utf-8", "replace") if p else None, model) for p in pages.to_pylist()]
        return [pa.array(texts, pa.string()), pa.array([len(t) for t in texts], pa.int64())]

    return add_in_python(pages, html, f"`{text}` string, n_chars long", run).drop(html)
