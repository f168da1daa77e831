"""Web pages as trees of block elements and text blocks, with the features that tell main text from the rest."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass, field
from html.parser import HTMLParser

import numpy as np

HIDDEN = frozenset("head script style noscript template title svg math iframe object select textarea button".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# What can stand in a page's head; anything else begins its body.
IN_HEAD = frozenset("title style script noscript template meta link base".split())
# Parts of drawings and formulas that hold ordinary elements; elsewhere in them, a block element ends them.
HOLDS_BLOCKS = frozenset("foreignobject desc annotation-xml".split())
BLOCKS = frozenset(
    "html body main article section nav header footer aside div p h1 h2 h3 h4 h5 h6 ul ol li dl dt dd table thead tbody tfoot tr td th "
    "blockquote pre figure figcaption form fieldset details summary address dialog center hr".split()
)
# A new element of the first kind ends an open one of the kinds after it.
CLOSES = {"li": {"li", "p"}, "dt": {"dd", "dt", "p"}, "dd": {"dd", "dt", "p"}, "tr": {"tr", "td", "th", "p"}, "td": {"td", "th", "p"}, "th": {"td", "th", "p"}}
_WORD = re.compile(r"[a-z]+")
_SPACE = re.compile(r"\s+")


@dataclass(slots=True)
class Node:
    """A block element, or a text block (``tag`` is empty)."""

    tag: str
    parent: int
    depth: int
    words: tuple[str, ...] = ()
    text: str = ""
    linked: int = 0
    children: list[int] = field(default_factory=list)


class PageTree(HTMLParser):
    """Builds ``nodes`` in page order; unclosed and stray tags are tolerated, hidden elements left out.

    ``hidden`` holds the open elements from the outermost hidden one on. An unclosed one ends with its parent, or
    where an element begins that cannot stand in it.
    """

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.nodes = [Node("", -1, 0)]
        self.open, self.hidden, self.links = [0], [], 0
        self.inline: Counter[str] = Counter()
        self.parts: list[str] = []
        self.linked = 0
        self.feed(html)
        self.close()
        self.end_text()

    def end_text(self) -> None:
        text = _SPACE.sub(" ", "".join(self.parts)).strip()
        if text:
            self.add(Node("", self.open[-1], len(self.open), text=text, linked=min(self.linked, len(text))))
        self.parts, self.linked = [], 0

    def add(self, node: Node) -> None:
        self.nodes[node.parent].children.append(len(self.nodes))
        self.nodes.append(node)

    def end_hidden_before(self, tag: str) -> None:
        """End the hidden elements in which ``tag`` cannot begin."""
        if self.hidden[0] == "head" and (tag == "body" or (len(self.hidden) == 1 and tag not in IN_HEAD)):
            self.hidden.clear()
        elif tag in ("button", "select") and tag in self.hidden:
            del self.hidden[self.hidden.index(tag) :]
        elif tag in BLOCKS:
            for i in range(len(self.hidden) - 1, -1, -1):
                if self.hidden[i] in HOLDS_BLOCKS:
                    break
                if self.hidden[i] in ("svg", "math"):
                    del self.hidden[i:]
                    break

    def handle_starttag(self, tag, attrs):
        if self.hidden:
            self.end_hidden_before(tag)
        if self.hidden:
            if tag not in VOID:
                self.hidden.append(tag)
            return
        if tag not in VOID and tag not in HIDDEN and tag not in BLOCKS:
            self.inline[tag] += 1
        if tag in HIDDEN:
            self.hidden.append(tag)
        elif tag in BLOCKS:
            self.end_text()
            ended = CLOSES.get(tag, {"p"})
            while self.nodes[self.open[-1]].tag in ended:
                self.open.pop()
            words = [w for k, v in attrs if k in ("class", "id", "role", "aria-label", "itemprop") and v for w in _WORD.findall(v.lower())]
            self.add(Node(tag, self.open[-1], len(self.open), (f"<{tag}>", *words)))
            if tag not in VOID:
                self.open.append(len(self.nodes) - 1)
        elif tag == "a":
            self.links += 1
        elif tag == "br":
            self.parts.append(" ")

    def handle_endtag(self, tag):
        if tag in self.hidden:
            while self.hidden.pop() != tag:
                pass
            return
        if self.hidden:
            if not self.inline[tag] and not any(self.nodes[i].tag == tag for i in self.open):
                return
            self.hidden.clear()
        self.inline[tag] = max(0, self.inline[tag] - 1)
        if tag == "a":
            self.links = max(0, self.links - 1)
        elif tag in BLOCKS:
            self.end_text()
            self.links = 0
            if any(self.nodes[i].tag == tag for i in self.open):
                while self.nodes[self.open.pop()].tag != tag:
                    pass

    def handle_data(self, data):
        if self.hidden == ["head"] and data.strip():
            self.hidden.clear()
        if not self.hidden:
            self.parts.append(data)
            if self.links:
                self.linked += len(data)


def features(nodes: list[Node], evidence: dict[str, float]) -> np.ndarray:
    """One row per node. ``evidence`` is the weight of each attribute token and tag, learnt from labelled pages."""
    n = len(nodes)
    own = np.array([sum(evidence.get(w, 0.0) for w in x.words) for x in nodes])
    chars = np.array([len(x.text) for x in nodes], float)
    linked = np.array([x.linked for x in nodes], float)
    stops = np.array([sum(map(x.text.count, ".,;:!?")) for x in nodes], float)
    elements, texts = np.ones(n), (chars > 0).astype(float)
    for i in range(n - 1, 0, -1):
        p = nodes[i].parent
        for total in (chars, linked, stops, elements, texts):
            total[p] += total[i]
    above, worst, place, siblings = np.zeros(n), np.zeros(n), np.zeros(n), np.ones(n)
    for i, x in enumerate(nodes):
        for k, c in enumerate(x.children):
            above[c] = above[i] + own[i]
            worst[c] = min(worst[i], own[i])
            place[c], siblings[c] = k / len(x.children), len(x.children)
    parent = np.array([max(x.parent, 0) for x in nodes])
    size = np.maximum(chars, 1)
    return np.stack(
        [
            own, above, worst, np.array([x.depth for x in nodes], float), np.log1p(chars), chars / elements, chars / np.maximum(texts, 1), linked / size,
            stops / size, chars / np.maximum(chars[parent], 1), chars / max(chars[0], 1), place, siblings, own[parent],
        ],
        axis=1,
    )


def decode(nodes: list[Node], scores: np.ndarray) -> list[str]:
    """The text blocks of the most likely choice of subtrees, in page order.

    Each subtree is taken whole, left out whole, or decided child by child, whichever has the highest total score. So
    no element can be chosen while an ancestor that holds it is rejected, or the other way round.
    """
    scores = np.clip(scores, -4, 4)
    whole, best, choice = scores.copy(), np.zeros(len(nodes)), [""] * len(nodes)
    split = np.zeros(len(nodes))
    for i in range(len(nodes) - 1, -1, -1):
        options = [(0.0, "none"), (whole[i], "all")] + ([(split[i], "split")] if nodes[i].children else [])
        best[i], choice[i] = max(options, key=lambda o: o[0])
        if i:
            whole[nodes[i].parent] += whole[i]
            split[nodes[i].parent] += best[i]
    out = []
    for i, x in enumerate(nodes):
        if i and choice[x.parent] != "split":
            choice[i] = choice[x.parent]
        if x.text and choice[i] == "all":
            out.append(x.text)
    return out
