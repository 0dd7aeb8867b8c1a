"""Main text of web pages, by a tree-structured model of the page.

Elements and runs of text are the nodes of a tree. Each is either main text or not.
A node's own features (tag, names, length, links) and the state of its parent
speak for one or the other. Messages from the leaves up and back down give every
node's exact probability. The weights are trained on labelled pages so that these
probabilities match the labels.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from minekit.llm.labelled_pages import ARTICLE, MARK, labelled_pages
from minekit.llm.words import slices
from minekit.runtime import read_table

#: Elements that run on within a line of text; all others start a block.
INLINE = set("a abbr b bdi bdo big cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp small span strike strong sub sup time tt u var wbr".split())
#: Elements without readable text.
SILENT = set("head title script style noscript template iframe object svg canvas select option textarea button".split())
EMPTY = set("area base br col embed hr img input link meta param source track wbr".split())
IN_HEAD = set("title meta link script style base noscript template".split())
#: A start tag of the key also ends an open element of these kinds, up to one of its borders.
CLOSES = {"li": ({"li"}, {"ul", "ol"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}), "tr": ({"tr"}, {"table"}), "td": ({"td", "th"}, {"tr"}), "th": ({"td", "th"}, {"tr"}), "body": ({"head"}, set())}

#: Without a name these only arrange a page, so what they hold belongs to the element around them.
PLAIN = INLINE | {"div", "center", "tbody", "thead", "tfoot"}
#: The root stands for these, as pages may leave them out.
OUTERMOST = {"html", "body"}

PASSES = 12
RATE = 2.0


@dataclass
class Node:
    """An element, or a run of text in it (text is not None). Runs of one block have the same `block`."""

    parent: int
    features: list[str]
    main: bool = False
    text: str | None = None
    block: int = 0


@dataclass
class Model:
    """Weight of each feature, and log potentials by the states of parent and child."""

    weights: dict[str, float] = field(default_factory=dict)
    pairs: list[list[float]] = field(default_factory=lambda: [[0.0, 0.0], [0.0, 0.0]])


@dataclass
class _Open:
    """An open element: its node or the one that stands for it, its tag, and its label in training pages."""

    node: int
    tag: str
    main: bool = False
    block: int = 0  # where the innermost element that starts a block is in the list of open ones


class _Tree(HTMLParser):
    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.nodes = [Node(-1, ["tag:root"])]
        self.open = [_Open(0, "root")]
        self.run: list[str] = []
        self.runs: list[Node] = []
        self.linked = self.silent = self.block = 0
        self.tags = Counter(["root"])

    def _end_run(self, same_block: bool = False) -> None:
        text = "".join(self.run)
        around = self.open[-1]
        if text and not text.isspace():
            self.nodes.append(Node(around.node, ["text", f"text:{self.open[around.block].tag}"], around.main, text, self.block))
            self.runs.append(self.nodes[-1])
            self.run = []
        if not same_block:
            # All runs of a block have its length and share of links.
            size = len(" ".join("".join(node.text or "" for node in self.runs).split()))
            for node in self.runs:
                node.features += [f"size:{min(5, size.bit_length() // 2)}", f"links:{2 * self.linked >= size}"]
            self.run, self.runs, self.linked = [], [], 0
            self.block += 1

    def _close_to(self, depth: int) -> None:
        gone = self.open[depth:]
        inline = all(e.tag in INLINE for e in gone)
        if not inline or any(e.node != self.open[depth - 1].node for e in gone):
            self._end_run(inline)
        self.silent -= sum(e.tag in SILENT for e in gone)
        self.tags.subtract(e.tag for e in gone)
        del self.open[depth:]

    def _close_any(self, tags: set[str], borders: set[str], lowest: int = 1) -> None:
        """Close the innermost open element of these kinds, unless a border or `lowest` comes first."""
        if any(self.tags[tag] for tag in tags):
            for depth in range(len(self.open) - 1, lowest - 1, -1):
                if self.open[depth].tag in tags:
                    return self._close_to(depth)
                if self.open[depth].tag in borders:
                    return None

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        inline = tag in INLINE
        if tag == "br":
            self.run.append(" ")
            return
        if not inline:
            block = self.open[-1].block
            if self.open[block].tag == "p" or self.open[block].tag == "head" and tag not in IN_HEAD:
                self._close_to(block)
            self._close_any(*CLOSES.get(tag, (set(), set())))
            self._end_run()
        if tag in EMPTY:
            return
        around, values = self.open[-1], {k: v or "" for k, v in attrs}
        names = re.findall(r"[a-z]+", re.sub(r"([a-z])([A-Z])", r"\1 \2", " ".join(values.get(k, "") for k in ("class", "id", "role"))).lower())
        main = values[MARK] == "1" if MARK in values else around.main
        node = around.node
        if tag in OUTERMOST:
            self.nodes[0].main = main
        elif names or tag not in PLAIN:
            if inline:
                self._end_run(same_block=True)
            self.nodes.append(Node(node, [f"tag:{tag}", *(f"name:{x}" for x in dict.fromkeys(names))], main))
            node = len(self.nodes) - 1
        self.open.append(_Open(node, tag, main, around.block if inline else len(self.open)))
        self.silent += tag in SILENT
        self.tags[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        self._close_any({tag}, set(), self.open[-1].block + 1 if tag in INLINE else 1)

    def handle_data(self, data: str) -> None:
        if not self.silent:
            self.run.append(data)
            self.linked += len(data) if self.tags["a"] else 0


_CONTAINERS = {f"name:{x}" for x in re.findall(r"[a-z]+", ARTICLE)}


def _is_container(node: Node) -> bool:
    tag, *names = node.features
    return tag in ("tag:article", "tag:main") or node.text is None and bool(names) and _CONTAINERS.issuperset(names)


def page_tree(html: str) -> list[Node]:
    """The nodes of a page, parents before children, texts in page order.

    The root also tells whether some element is named like one for the main text. If
    none is, the text may stand right in the page.
    """
    tree = _Tree()
    tree.feed(html)
    tree.close()
    tree._end_run()
    tree.nodes[0].features.append(f"container:{any(map(_is_container, tree.nodes))}")
    return tree.nodes


def marginals(nodes: Sequence[Node], model: Model) -> tuple[list[float], list[list[float]]]:
    """Probability that each node is main text, and for each node those of the four states of parent and node.

    One pass of messages from the leaves to the root, one back.
    """
    own = [sum(model.weights.get(f, 0.0) for f in node.features) for node in nodes]
    pairs = model.pairs
    below = [[0.0, x] for x in own]  # log potential of a node and all beneath it, by its state
    up = [[0.0, 0.0] for _ in nodes]
    for i in range(len(nodes) - 1, 0, -1):
        low, high = below[i]
        up[i] = [_add(pairs[p][0] + low, pairs[p][1] + high) for p in (0, 1)]
        parent = below[nodes[i].parent]
        parent[0] += up[i][0]
        parent[1] += up[i][1]
    belief = [below[0]] + [[0.0, 0.0]] * (len(nodes) - 1)
    joint = [[0.0] * 4 for _ in nodes]
    for i in range(1, len(nodes)):
        above = belief[nodes[i].parent]
        states = [above[p] - up[i][p] + pairs[p][c] + below[i][c] for p in (0, 1) for c in (0, 1)]
        belief[i] = [_add(states[0], states[2]), _add(states[1], states[3])]
        top = max(states)
        weights = [math.exp(x - top) for x in states]
        joint[i] = [x / sum(weights) for x in weights]
    return [1 / (1 + math.exp(min(700.0, b[0] - b[1]))) for b in belief], joint


def _add(a: float, b: float) -> float:
    """log(exp(a) + exp(b))"""
    return max(a, b) + math.log1p(math.exp(-abs(a - b)))


def train(pages: Sequence[str]) -> Model:
    """Fit the weights to pages whose elements carry the label attribute, by likelihood ascent; the second half of the passes is averaged."""
    trees, model = [page_tree(page) for page in pages], Model()
    mean, late = Model(), PASSES - PASSES // 2
    for step in range(PASSES):
        rate = RATE / (1 + step / 2)
        for nodes in trees:
            found, joint = marginals(nodes, model)
            for node, likely in zip(nodes, found, strict=True):
                for name in node.features:
                    model.weights[name] = model.weights.get(name, 0.0) * (1 - rate * 1e-3) + rate * (node.main - likely)
            for node, states in zip(nodes[1:], joint[1:], strict=True):
                seen = 2 * nodes[node.parent].main + node.main
                for state, likely in enumerate(states):
                    model.pairs[state // 2][state % 2] += rate / 10 * ((state == seen) - likely)
        if step >= PASSES - late:
            for name, weight in model.weights.items():
                mean.weights[name] = mean.weights.get(name, 0.0) + weight / late
            mean.pairs = [[m + x / late for m, x in zip(*rows, strict=True)] for rows in zip(mean.pairs, model.pairs, strict=True)]
    return mean


def main_text(html: str | None, model: Model) -> str:
    """Blocks of main text joined by line ends; white space within a block is one space."""
    nodes = page_tree(html or "")
    blocks: dict[int, list[str]] = {}
    for node, likely in zip(nodes, marginals(nodes, model)[0], strict=True):
        if node.text is not None and likely >= 0.5:
            blocks.setdefault(node.block, []).append(node.text)
    return "\n".join(" ".join("".join(texts).split()) for texts in blocks.values())


def extract_text(pages: DataFrame, html: str = "html", labelled: Sequence[str] | None = None) -> DataFrame:
    """Replace the column `html` by `text`, the main text of each page; empty for null and blank pages.

    `labelled` are pages to train on, whose elements carry the attribute data-main
    with 1 or 0; by default those of `labelled_pages`. A column already called
    `text` is dropped.
    """
    model = train(labelled if labelled is not None else labelled_pages())

    def extracted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, html):
            at = part.schema.get_field_index(html)
            yield part.set_column(at, "text", pa.array([main_text(x, model) for x in part[html].to_pylist()], pa.string()))

    rows = pages.drop("text")
    rows = rows.withColumn(html, rows[html].cast("string"))
    return rows.mapInArrow(extracted, rows.withColumnRenamed(html, "text").schema)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every page and its length in characters."""
    return extract_text(read_table(spark, data_dir, "pages")).selectExpr("page_id", "url", "text", "char_length(text) AS n_chars")
