"""Main text of web pages by a graphical model over the page's tree.

Each block of a page, and each element that holds blocks, either belongs to the article or not.
What an element is called and what a text looks like speak for one or the other, and a child mostly
goes with its parent. Messages pass up the tree and down again, after which every block knows its
probability given the whole page (the sum-product algorithm, exact on trees). All potentials are
counted on labelled pages.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterable
from dataclasses import dataclass, field
from html.parser import HTMLParser
from math import exp, log

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from taxroll.llm.labelled_pages import labelled_pages
from taxroll.sources.tables import table_path

# Elements that begin a block of their own; all others are part of the running text.
BLOCKS = frozenset(
    "html head body main article section aside nav header footer div p h1 h2 h3 h4 h5 h6 ul ol li dl dt dd table caption"
    " thead tbody tfoot tr td th blockquote pre figure figcaption form fieldset legend label select option button details"
    " summary dialog address menu hr center video audio canvas svg object".split()
)
HIDDEN = frozenset("script style title textarea template noscript iframe".split())
EMPTY = frozenset(["hr"])
# What a new element of these kinds ends, where the end tag may be left out.
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
# Words in class, id and role that name what surrounds an article, and the article itself.
SURROUNDINGS = frozenset(
    "ad ads advert advertisement adsense aside author banner bar breadcrumb breadcrumbs byline comment comments consent cookie"
    " cookies disqus footer form header login masthead menu meta modal nav navbar navigation newsletter notice overlay pager"
    " pagination popup privacy promo promoted recommended related reply respond search share sharing sidebar signup social"
    " sponsor sponsored subscribe tags toolbar topbar widget".split()
)
ARTICLE = frozenset("article body content entry main post story text".split())
LABEL = "data-main"


@dataclass
class Node:
    """An element, or a block of text if ``text`` is set."""

    parent: int
    kind: str  # what an element is called, or what a text looks like
    text: str = ""
    label: bool = False
    weight: float = 1.0  # how much its kind says about the parent


@dataclass
class Page(HTMLParser):
    """Reads a page into nodes, parents before children."""

    nodes: list[Node] = field(default_factory=lambda: [Node(-1, "page")])

    def __post_init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.open: list[tuple[str, int]] = [("page", 0)]
        self.depths: dict[str, list[int]] = defaultdict(list)  # where in ``open`` each kind of element stands
        self.parts: list[str] = []
        self.linked = self.hidden = self.in_link = 0

    @classmethod
    def read(cls, html: str) -> list[Node]:
        page = cls()
        page.feed(html)
        page.close()
        page.end_block()
        # Blocks that look alike side by side, such as the links of a list, speak as one.
        alike = Counter((n.parent, n.kind) for n in page.nodes)
        for node in page.nodes[1:]:
            node.weight = page.nodes[node.parent].weight / alike[node.parent, node.kind]
        return page.nodes

    def end_block(self) -> None:
        text = " ".join("".join(self.parts).split())
        if text:
            words = text.count(" ") + 1
            length = "long" if words > 25 else "middle" if words > 8 else "short"
            links = "linked" if 2 * self.linked > len(text) else "unlinked"
            parent = self.open[-1][1]
            self.nodes.append(Node(parent, f"text {length} {links}", text, self.nodes[parent].label))
        self.parts, self.linked = [], 0

    def close_to(self, tags: Iterable[str], within: str = "") -> None:
        """End the innermost open element of ``tags``, unless one of ``within`` lies nearer."""
        innermost = lambda kinds: max((self.depths[k][-1] for k in kinds if self.depths[k]), default=0)
        depth = innermost(tags)
        if depth > innermost(within.split()):
            for tag, _ in self.open[depth:]:
                self.depths[tag].pop()
            del self.open[depth:]

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in HIDDEN:
            self.hidden = tag
        elif tag == "a":
            self.in_link = 1
        elif tag == "br":
            self.parts.append(" ")
        elif tag in BLOCKS:
            self.end_block()
            self.in_link = 0
            self.close_to(["p"], "div section article td th li blockquote table form aside")
            if tag in ENDS:
                self.close_to(ENDS[tag], "ul ol dl table select")
            if tag in EMPTY:
                return
            given = dict(attrs)
            names = re.findall(r"[a-z]+", " ".join(given.get(a) or "" for a in ("class", "id", "role")).lower())
            kind = tag
            if not SURROUNDINGS.isdisjoint(names):
                kind += " surroundings"
            elif not ARTICLE.isdisjoint(names):
                kind += " article"
            parent = self.open[-1][1]
            label = given[LABEL] == "1" if LABEL in given else self.nodes[parent].label
            self.nodes.append(Node(parent, kind, label=label))
            self.depths[tag].append(len(self.open))
            self.open.append((tag, len(self.nodes) - 1))

    def handle_endtag(self, tag: str) -> None:
        if tag == self.hidden:
            self.hidden = 0
        elif tag == "a":
            self.in_link = 0
        elif tag in BLOCKS:
            self.end_block()
            self.close_to([tag])

    def handle_data(self, data: str) -> None:
        if not self.hidden:
            self.parts.append(data)
            self.linked += len(data.strip()) * self.in_link


@dataclass
class PageModel:
    """``says[kind]``: how much a child of that kind speaks for its parent being of the article, as log-odds.
    ``child[kind][p][c]``: how often such a child is c where its parent is p."""

    says: dict[str, float]
    child: dict[str, list[list[float]]]
    unseen: list[list[float]]

    @classmethod
    def fit(cls, pages: Iterable[str]) -> PageModel:
        """Count on pages whose elements say by ``data-main`` 1 or 0 whether what they hold belongs to
        the article; elements without it follow their parent."""
        every = [[1.0, 1.0], [1.0, 1.0]]
        pairs: dict[str, list[list[float]]] = defaultdict(lambda: [[0.0, 0.0], [0.0, 0.0]])
        for nodes in map(Page.read, pages):
            for node in nodes[1:]:
                for table in (every, pairs[node.kind]):
                    table[nodes[node.parent].label][node.label] += 1
        unseen = [[n / sum(row) for n in row] for row in every]
        rate = lambda table, p: (sum(table[p]) + 0.5) / (sum(every[p]) + 1)
        says = {kind: log(rate(table, 1) / rate(table, 0)) for kind, table in pairs.items()}
        smooth = lambda table: [[(table[p][c] + unseen[p][c]) / (sum(table[p]) + 1) for c in (0, 1)] for p in (0, 1)]
        return cls(says, {kind: smooth(table) for kind, table in pairs.items()}, unseen)

    def marginals(self, nodes: list[Node]) -> list[float]:
        """Log-odds of each node to belong to the article, given the whole page."""
        even = lambda odds: exp(min(max(odds, -50.0), 50.0))
        own, up = [0.0] * len(nodes), [0.0] * len(nodes)
        rates = [self.child.get(n.kind, self.unseen) for n in nodes]
        for i in range(len(nodes) - 1, 0, -1):
            (p00, p01), (p10, p11) = rates[i]
            e = even(own[i])
            up[i] = log((p10 + p11 * e) / (p00 + p01 * e))
            own[nodes[i].parent] += up[i] + nodes[i].weight * self.says.get(nodes[i].kind, 0.0)
        for i in range(1, len(nodes)):
            (p00, p01), (p10, p11) = rates[i]
            e = even(own[nodes[i].parent] - up[i])
            own[i] += log((p01 + p11 * e) / (p00 + p10 * e))
        return own

    def extract(self, html: str) -> str:
        nodes = Page.read(html)
        return "\n\n".join(n.text for n, odds in zip(nodes, self.marginals(nodes), strict=True) if n.text and odds > 0)


def main_text(html: Column, model: PageModel | None = None) -> Column:
    """The article of each whole page: its blocks in page order, an empty line between them.

    White space inside a block becomes one space. Null and pages without an article give an empty
    text."""
    fitted = model or PageModel.fit(labelled_pages())

    def extract(pages: pa.Array) -> pa.Array:
        return pa.array([fitted.extract(p or "") for p in pages.to_pylist()], pa.string())

    return F.arrow_udf(extract, "string")(html)


def page_texts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every page."""
    pages = spark.read.parquet(table_path(tables_dir, "pages"))
    return pages.select("page_id", "url", main_text(F.col("html")).alias("text")).withColumn(
        "n_chars", F.char_length("text").cast("long")
    )
