"""The main text of web pages, by a minimum cut between content and boilerplate.

A page is parsed into blocks of text.  What a block's surroundings, its class names, its links and
its length say for or against content becomes its capacity to one of two terminals.
Neighbouring blocks, and blocks next to each other in one container, are tied by smaller
capacities.  The minimum cut labels all blocks of a page at once, so a short line goes
with the text around it, and a link list within an article doesn't.
"""

from __future__ import annotations

import re
from collections import Counter, deque
from dataclasses import dataclass, field
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.column_names import unused_names
from tidewater.llm.documents import pages

# Elements that start and end a block of text, that hold no text to read, and that have no end tag.
BLOCK_TAGS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure"
    " footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol p pre search section summary"
    " table tbody tfoot thead tr ul".split()
)
UNREAD_TAGS = frozenset(
    "head script style noscript template svg annotation annotation-xml iframe object canvas audio video title".split()
)
# All that a head can hold: anything else ends it, as its end tag may be left out.
HEAD_TAGS = frozenset("base basefont bgsound link meta noframes noscript script style template title".split())
VOID_TAGS = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# An element that starts ends an open one of these.
CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}

# Evidence for (positive) or against content, in units of log odds.
TAG_EVIDENCE = {
    "article": 3.0, "main": 2.0, "nav": -8.0, "menu": -8.0, "footer": -8.0, "aside": -8.0, "header": -6.0, "form": -8.0,
    "button": -8.0, "select": -8.0, "textarea": -8.0, "dialog": -8.0, "search": -8.0,
}
AGAINST = -8.0
# A name like has-sidebar tells what else is there, and an entry's own header holds its title.
AGAINST_NAMES = re.compile(
    r"(?:^|[\s_-])(?<!\bhas[_-])(?<!\bwith[_-])(?<!\bno[_-])(?<!\barticle[_-](?=header))(?<!\bentry[_-](?=header))(?<!\bpost[_-](?=header))"
    r"(?:ads?|adverts?|advertisement|advertising|banner|breadcrumbs?|byline|captcha|comments?|consent|cookies?"
    r"|disclaimer|disqus|footer|form|gdpr|header|login|masthead|menu|modal|nav|navbar|navigation|newsletter|notice|pagination|pager|popup"
    r"|promo|promoted|recommended|related|replies|reply|respond|search|share|sharing|sidebar|signup|social|sponsored|sponsor"
    r"|subscribe|tags|toolbar|widget)(?:$|[\s_-])",
    re.IGNORECASE,
)
FOR_NAMES = re.compile(r"(?:^|[\s_-])(?:article|content|entry|main|post|story|text)(?:$|[\s_-])", re.IGNORECASE)
FOR_NAMED = 1.0
LINK_EVIDENCE = -6.0
PLAIN_BIAS = -1.0
WORD_EVIDENCE, MOST_WORD_EVIDENCE = 0.1, 3.0
NEXT_TIE, SIBLING_TIE = 0.4, 0.6

TEXTS = "text string, n_blocks int, n_content int"


@dataclass
class Element:
    tag: str
    evidence: float  # of the tags of itself and all around it, and of names for content
    number: int
    in_article: bool = False
    unread: bool = False
    in_link: bool = False
    block: int = 0  # the number of the innermost block element, itself included
    named: int = -1  # the innermost element around it whose name speaks against content


@dataclass
class Block:
    parent: int
    evidence: float
    named: int = -1
    in_article: bool = False
    text: list[str] = field(default_factory=list)
    linked: int = 0


class BlockParser(HTMLParser):
    """Collects the text blocks of a page with the evidence of the elements around them."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.open = [Element("", 0.0, 0)]
        self.open_tags: Counter[str] = Counter()
        self.elements = 0
        self.blocks: list[Block] = []
        self.current: Block | None = None
        # Of elements whose names speak against content: the one around each, and which of them hold the page's article.
        self.around_named: list[int] = []
        self.around_article: dict[str, int] = {}

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if self.open_tags["head"] and tag not in HEAD_TAGS and tag != "head":
            self.handle_endtag("head")
        if tag in BLOCK_TAGS:
            self.current = None
            if self.open_tags["p"]:
                self.handle_endtag("p")
        if tag in ("br", "td", "th") and self.current:
            self.current.text.append(" ")
        if tag in VOID_TAGS:
            return
        if self.open[-1].tag in CLOSES.get(tag, ()):
            self.open_tags[self.open.pop().tag] -= 1
        around = self.open[-1]
        evidence, against = TAG_EVIDENCE.get(tag, 0.0), any(k == "hidden" for k, _ in attrs)
        if tag == "header" and around.in_article:  # holds the article's own heading
            evidence = 0.0
        words = " ".join(v for k, v in attrs if v and k in ("class", "id", "role"))
        if words and tag not in ("html", "body"):
            if tag not in ("article", "main") and AGAINST_NAMES.search(words):
                against = True
            elif FOR_NAMES.search(words):
                evidence += FOR_NAMED
        self.elements += 1
        named = around.named
        if against:
            named = len(self.around_named)
            self.around_named.append(around.named)
        if tag in ("article", "main"):
            self.around_article.setdefault(tag, around.named)
        self.open_tags[tag] += 1
        self.open.append(
            Element(
                tag, around.evidence + evidence, self.elements, around.in_article or tag in ("article", "main"),
                around.unread or tag in UNREAD_TAGS, around.in_link or tag == "a",
                self.elements if tag in BLOCK_TAGS else around.block, named,
            )
        )

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCK_TAGS:
            self.current = None
        if self.open_tags[tag]:
            while self.open_tags[tag]:
                last = self.open.pop().tag
                self.open_tags[last] -= 1
                if last == tag:
                    return

    def handle_data(self, data: str) -> None:
        if self.open[-1].tag == "head" and data.strip():
            self.handle_endtag("head")
        element = self.open[-1]
        if element.unread:
            return
        if self.current is None:
            if not data.strip():
                return
            # The tie is to what stands around the element that holds the text.
            holder = self.open[-2].block if len(self.open) > 1 else 0
            self.current = Block(holder, element.evidence, element.named, element.in_article)
            self.blocks.append(self.current)
        self.current.text.append(data)
        if element.in_link:
            self.current.linked += len(data)

    def add_names(self) -> None:
        """Add what names say against blocks.

        A name doesn't count where the element holds the page's main part, or its first article, and most of the text in
        articles: it then names the page's layout.
        """
        inside = [0] * len(self.around_named)
        total = 0
        for block in self.blocks:
            if block.in_article:
                size = sum(map(len, block.text)) - block.linked
                total += size
                if block.named >= 0:
                    inside[block.named] += size
        for k in range(len(inside) - 1, 0, -1):
            if self.around_named[k] >= 0:
                inside[self.around_named[k]] += inside[k]
        layout, k = set(), self.around_article.get("main", self.around_article.get("article", -1))
        while k >= 0:
            if 2 * inside[k] >= total:
                layout.add(k)
            k = self.around_named[k]
        sums: list[float] = []
        for k, around in enumerate(self.around_named):
            sums.append((sums[around] if around >= 0 else 0.0) + (0.0 if k in layout else AGAINST))
        for block in self.blocks:
            if block.named >= 0:
                block.evidence += sums[block.named]


def score(block: Block) -> float:
    """Log odds that a block is content."""
    size = sum(map(len, block.text)) or 1
    words = min(MOST_WORD_EVIDENCE, WORD_EVIDENCE * sum(x.count(" ") + 1 for x in block.text))
    return PLAIN_BIAS + block.evidence + words + LINK_EVIDENCE * block.linked / size


def source_side(scores: list[float], ties: list[tuple[int, int, float]]) -> list[bool]:
    """The nodes on the source side of a minimum cut.

    A positive score is a node's capacity from the source, a negative one its capacity to the
    sink; ``ties`` are capacities between two nodes, the same both ways.
    """
    left = list(scores)  # capacity not used yet: from the source if positive, to the sink if negative
    edges: list[dict[int, float]] = [{} for _ in scores]
    for a, b, capacity in ties:
        edges[a][b] = edges[a].get(b, 0.0) + capacity
        edges[b][a] = edges[b].get(a, 0.0) + capacity
    cut_off: set[int] = set()  # no source can reach these any more, so no later search needs to look at them
    for sink in [k for k, s in enumerate(scores) if s < 0]:
        while left[sink] < 0 and sink not in cut_off:
            came, queue, start = {sink: -1}, deque([sink]), -1
            while queue and start < 0:  # back from the sink's node to one that the source still feeds
                node = queue.popleft()
                for other in edges[node]:
                    if other not in came and other not in cut_off and edges[other][node] > 1e-9:
                        came[other] = node
                        if left[other] > 1e-9:
                            start = other
                            break
                        queue.append(other)
            if start < 0:
                cut_off.update(came)
                break
            path, node = [], start
            while came[node] >= 0:
                path.append((node, came[node]))
                node = came[node]
            flow = min(left[start], -left[sink], *(edges[a][b] for a, b in path))
            for a, b in path:
                edges[a][b] -= flow
                edges[b][a] += flow
            left[start] -= flow
            left[sink] += flow
            if left[sink] > -1e-9:
                left[sink] = 0.0
    side = [x > 1e-9 for x in left]
    queue = deque(k for k, x in enumerate(side) if x)
    while queue:
        node = queue.popleft()
        for other, capacity in edges[node].items():
            if capacity > 1e-9 and not side[other]:
                side[other] = True
                queue.append(other)
    return side


def page_blocks(html: str | None) -> list[tuple[str, bool]]:
    """All text blocks of a page in order, and whether each is content."""
    parser = BlockParser()
    parser.feed(html or "")
    parser.close()
    parser.add_names()
    last_in: dict[int, int] = {}
    ties = []
    for k, block in enumerate(parser.blocks):
        if k:
            ties.append((k - 1, k, NEXT_TIE))
        if block.parent in last_in:
            ties.append((last_in[block.parent], k, SIBLING_TIE))
        last_in[block.parent] = k
    content = source_side([score(b) for b in parser.blocks], ties)
    return [(" ".join("".join(b.text).split()), c) for b, c in zip(parser.blocks, content)]


def with_main_text(df: DataFrame, html_col: str = "html") -> DataFrame:
    """``df`` with the main text of its pages as ``text`` in place of the html, and counts of blocks.

    White space within a block becomes one space, and blocks are joined by an empty line.  A
    null or empty page, and one without content, has an empty text.
    """

    @F.pandas_udf(TEXTS)
    def extract(html: pd.Series) -> pd.DataFrame:
        rows = []
        for blocks in map(page_blocks, html):
            content = [text for text, kept in blocks if kept]
            rows.append(("\n\n".join(content), len(blocks), len(content)))
        return pd.DataFrame(rows, columns=["text", "n_blocks", "n_content"])

    names = ["text", "n_blocks", "n_content"]
    (found,) = unused_names(df, "found")
    return df.withColumn(found, extract(html_col)).select(
        *(F.col(f"`{c}`") for c in df.columns if c not in (html_col, *names)), *(F.col(f"{found}.{c}") for c in names)
    )


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page."""
    return with_main_text(pages(spark, folder)).select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
