"""Main text of web pages by wrapper induction over the pages of a host.

Pages of one host come from few templates. Their block trees are aligned by
simple tree matching into one wrapper per host, whose slots know the texts that
most pages have there. Those texts are template; the texts that vary, less
navigation, adverts, comments and the like, are the page's content.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from functools import lru_cache
from html.parser import HTMLParser
from zlib import crc32

import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.session import materialize
from shoplake.sources.lake import read_table

#: Elements that start a block of text; all others are markup inside a block.
BLOCKS = frozenset(
    "html body article main section div p h1 h2 h3 h4 h5 h6 ul ol li dl dt dd table thead tbody tfoot tr td th caption"
    " blockquote pre figure figcaption header footer nav aside form fieldset address details summary hr title head".split()
)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose text is never content.
HIDDEN = frozenset("head nav footer aside form script style noscript template button select textarea iframe svg object".split())
#: Class and id names are hidden if they consist of such words, and perhaps of neutral ones:
#: "ad-slot" and "related-posts" are, "share-prices" is not.
HIDDEN_WORDS = frozenset(
    "ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments consent cookie cookies disqus footer"
    " login menu modal nav navbar navigation newsletter notice notices pager pagination popup promo related replies respond"
    " share sharing sidebar signup skip social sponsor sponsored subscribe toolbar widget".split()
)
NEUTRAL_WORDS = frozenset(
    "area articles bar block bottom box button buttons container content group holder inner item items left link links list"
    " message outer panel posts right row section site slot space thread top unit wrap wrapper".split()
)
#: Blocks nested deeper than this belong to the block around them.
DEEPEST = 100
ARTICLES = ("article", "main")
#: A new element of the first kind ends an open one of the second.
ENDS = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr", "td", "th"), "td": ("td", "th"), "th": ("td", "th")}
#: Text is template only if this many pages of the host agree on it, if they are at
#: least this share of the pages with its slot, and if all such text is a small share
#: of the host's: copies of one article agree on most.
AGREEING = 4
AGREEING_SHARE = 0.5
LARGEST_SHARE = 0.25
#: A slot counts up to twice as many texts; beyond that, the most frequent of them stay.
COUNTED = 256
SIBLINGS = 64
NAMES = re.compile(r"[a-z]+")


class Block:
    """An element with its text pieces and blocks in page order."""

    __slots__ = ("tag", "key", "depth", "hidden", "parts", "linked")

    def __init__(self, tag: str, names: str, depth: int = 0) -> None:
        words = [NAMES.findall(name) for name in names.lower().split()]
        self.tag, self.depth = tag, depth
        self.key = " ".join([tag, *(w for name in words for w in name)])
        self.hidden = tag in HIDDEN or any(
            not HIDDEN_WORDS.isdisjoint(name) and HIDDEN_WORDS | NEUTRAL_WORDS >= set(name) for name in words
        )
        self.parts: list = []
        self.linked = 0

    def texts(self) -> list[str]:
        """The block's own runs of text, white space made single spaces."""
        out, run = [], []
        for part in [*self.parts, None]:
            if isinstance(part, str):
                run.append(part)
            elif run:
                if text := " ".join("".join(run).split()):
                    out.append(text)
                run = []
        return out

    def is_links(self) -> bool:
        """Whether more than half of the block's own text is linked."""
        return 2 * self.linked > sum(len(p) for p in self.parts if isinstance(p, str))


class _Builder(HTMLParser):
    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.root = Block("html", "")
        self.title = ""
        self._open: list[tuple[str, Block]] = [("", self.root)]
        self._mute = 0

    def handle_starttag(self, tag, attrs):
        if tag == "br":
            self._open[-1][1].parts.append(" ")
        if tag in VOID or tag == "html":
            return
        block = self._open[-1][1]
        if tag in BLOCKS or tag in HIDDEN:
            ends = ENDS.get(tag, ()) + (("p",) if tag in BLOCKS else ())
            for i in range(len(self._open) - 1, 0, -1):
                name = self._open[i][0]
                if name in ends:
                    del self._open[i:]
                elif name in BLOCKS:
                    break
            parent = self._open[-1][1]
            names = " ".join(v for k, v in attrs if v and k in ("class", "id"))
            block = Block(tag, names, parent.depth + 1)
            parent.parts.append(block)
            if parent.depth >= DEEPEST and (tag == "form" or not block.hidden):
                # Its text goes on in the parent, as a run of its own.
                self._open.append((tag, parent))
                return
            around = {name for name, _ in self._open}
            if tag in ("body", "main") or (tag == "article" and tag not in around):
                # The page's main parts are content whatever their class names say, and
                # so is what holds them. Articles within an article are comments.
                block.hidden = False
                if around.isdisjoint(ARTICLES):
                    for _, holder in self._open:
                        holder.hidden = holder.tag in HIDDEN and holder.tag != "form"
        self._open.append((tag, block))

    def handle_endtag(self, tag):
        for i in range(len(self._open) - 1, 0, -1):
            if self._open[i][0] == tag:
                if tag in BLOCKS and self._open[i][1].depth >= DEEPEST:
                    self._open[i][1].parts.append(Block(tag, ""))
                del self._open[i:]
                return

    def handle_data(self, data):
        tag, block = self._open[-1]
        block.parts.append(data)
        if tag == "title":
            self.title += data
        elif tag == "a":
            block.linked += len(data)


def parse(html: str) -> tuple[Block, str]:
    """Block tree and title of a page; broken markup is read as far as it goes."""
    builder = _Builder()
    builder.feed(html)
    builder.close()
    return builder.root, " ".join(builder.title.split())


def checksum(text: str) -> int:
    return crc32(text.encode("utf-8", "surrogatepass"))


class Slot:
    """Like siblings of a page taken together: their kind, blocks and inner slots."""

    __slots__ = ("key", "blocks", "slots")

    def __init__(self, key: str, blocks: list[Block]) -> None:
        self.key, self.blocks, self.slots = key, blocks, []
        inner = [p for b in blocks for p in b.parts if not isinstance(p, str) and not p.hidden]
        runs: list[tuple[str, list[Block]]] = []
        for b in inner:
            if runs and runs[-1][0] == b.key:
                runs[-1][1].append(b)
            else:
                runs.append((b.key, [b]))
        if len(blocks) > 1 or len(runs) > SIBLINGS:
            # Repeated items, or a very long list: one slot per kind.
            kinds: dict[str, list[Block]] = {}
            for k, found in runs:
                kinds.setdefault(k, []).extend(found)
            runs = list(kinds.items())
        self.slots = [Slot(k, found) for k, found in runs]

    def shape(self) -> str:
        return self.key + "(" + ",".join(s.shape() for s in self.slots) + ")" if self.slots else self.key

    def outline(self) -> list:
        """As a wrapper of one page: kind, pages, pages and length by text, characters, slots."""
        texts = [t for b in self.blocks for t in b.texts()]
        common = {str(checksum(t)): [1, len(t)] for t in texts}
        return [self.key, 1, common, sum(map(len, texts)), [s.outline() for s in self.slots]]


def _matching(a: list, b: list) -> tuple[int, list[tuple[int | None, int | None]]]:
    """Simple tree matching: the most nodes two ordered lists of trees share, and how they align."""
    if [x[0] for x in a] == [x[0] for x in b]:
        return sum(1 + _matching(x[-1], y[-1])[0] for x, y in zip(a, b)), [(i, i) for i in range(len(a))]
    best = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
    gain = {}
    for i, x in enumerate(a):
        for j, y in enumerate(b):
            gain[i, j] = 1 + _matching(x[-1], y[-1])[0] if x[0] == y[0] else 0
            best[i + 1][j + 1] = max(best[i][j + 1], best[i + 1][j], best[i][j] + gain[i, j])
    pairs, i, j = [], len(a), len(b)
    while i or j:
        if i and j and gain[i - 1, j - 1] and best[i][j] == best[i - 1][j - 1] + gain[i - 1, j - 1]:
            i, j = i - 1, j - 1
            pairs.append((i, j))
        elif i and best[i][j] == best[i - 1][j]:
            i -= 1
            pairs.append((i, None))
        else:
            j -= 1
            pairs.append((None, j))
    return best[-1][-1], pairs[::-1]


def merge(a: list, b: list) -> list:
    """One wrapper for the pages of two."""
    slots = [
        merge(a[4][i], b[4][j]) if i is not None and j is not None else a[4][i] if j is None else b[4][j]
        for i, j in _matching(a[4], b[4])[1]
    ]
    common = dict(a[2])
    for k, (pages, length) in b[2].items():
        common[k] = [pages + common[k][0] if k in common else pages, length]
    if len(common) > 2 * COUNTED:
        common = dict(sorted(common.items(), key=lambda x: (-x[1][0], x[0]))[:COUNTED])
    return [a[0], a[1] + b[1], common, a[3] + b[3], slots]


def _under_article(wrapper: list) -> list[list]:
    """The outermost article or main slots with text."""
    found = []
    for slot in wrapper[4]:
        inner = [slot] if slot[0].split(" ")[0] in ARTICLES and _characters(slot) else _under_article(slot)
        found.extend(inner)
    return found


def _characters(slot: list) -> int:
    return slot[3] + sum(_characters(s) for s in slot[4])


class Wrapper:
    """Tells which blocks of a host's pages are content."""

    def __init__(self, tree: list) -> None:
        self._tree = tree
        self._articles = {id(s) for s in _under_article(tree)}
        total = sum(map(_characters, _under_article(tree))) or _characters(tree)
        self._most = LARGEST_SHARE * total
        self._known: dict[str, list[tuple[bool, bool, set[int]]]] = {}

    def _judge(self, slot: Slot, own: list | None, inside: bool, out: list) -> None:
        inside = inside or (own is not None and id(own) in self._articles)
        content = inside or not self._articles
        fixed: set[int] = set()
        if own is not None:
            agreed = {k: x for k, x in own[2].items() if x[0] >= max(AGREEING, AGREEING_SHARE * own[1])}
            if sum(pages * length for pages, length in agreed.values()) <= self._most:
                fixed = set(map(int, agreed))
        if not inside and slot.key.split(" ")[0] == "header":
            content = False
        # Outside articles, blocks of links are menus.
        out.append((content, inside, fixed))
        partner: dict[int, list] = {}
        if own is not None and slot.slots:
            outlines = [s.outline() for s in slot.slots]
            partner = {i: own[4][j] for i, j in _matching(outlines, own[4])[1] if i is not None and j is not None}
        for i, s in enumerate(slot.slots):
            self._judge(s, partner.get(i), inside, out)

    def text(self, html: str) -> str:
        """The page's content: its blocks in page order, joined by one space."""
        root, title = parse(html)
        top = Slot("html", [root])
        shape = top.shape()
        if (verdicts := self._known.get(shape)) is None:
            verdicts = []
            self._judge(top, self._tree, False, verdicts)
            self._known[shape] = verdicts
        template: dict[int, set[int]] = {}
        order = iter(verdicts)

        def visit(slot: Slot) -> None:
            content, linked, fixed = next(order)
            if content:
                template.update((id(b), fixed) for b in slot.blocks if linked or not b.is_links())
            for s in slot.slots:
                visit(s)

        visit(top)
        out: list[str] = []

        def read(block: Block) -> None:
            run: list[str] = []
            for part in [*block.parts, None]:
                if isinstance(part, str):
                    run.append(part)
                    continue
                if run and id(block) in template and (text := " ".join("".join(run).split())):
                    # A headline that the page's title repeats is content on any page.
                    headline = title and (text in title or title in text)
                    if headline or not template[id(block)] or checksum(text) not in template[id(block)]:
                        out.append(text)
                run = []
                if part is not None and not part.hidden:
                    read(part)

        read(root)
        return " ".join(out)


@lru_cache(maxsize=512)
def _wrapper(tree: str) -> Wrapper:
    return Wrapper(json.loads(tree))


def learn_wrappers(pages: DataFrame) -> DataFrame:
    """One wrapper per host, from all its pages: host, wrapper.

    Pages are merged where they lie; only wrappers are shuffled. A host's
    wrappers are merged in two steps, so a host with a third of all pages does
    not send one wrapper per partition to a single task.
    """

    def induce(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        part, found = TaskContext.get().partitionId(), {}

        def written() -> pd.DataFrame:
            return pd.DataFrame({"host": list(found), "part": part, "wrapper": [json.dumps(w) for w in found.values()]})

        for batch in batches:
            for host, html in zip(batch["host"], batch["html"]):
                if html:
                    outline = Slot("html", [parse(html)[0]]).outline()
                    found[host] = merge(found[host], outline) if host in found else outline
                if len(found) >= 5000:
                    yield written()
                    found.clear()
        if found:
            yield written()

    def combine(group: pd.DataFrame) -> pd.DataFrame:
        trees = [json.loads(w) for w in sorted(group["wrapper"])]
        whole = trees[0]
        for tree in trees[1:]:
            whole = merge(whole, tree)
        return pd.DataFrame({"host": [group["host"].iloc[0]], "part": 0, "wrapper": json.dumps(whole)})

    schema = "host STRING, part INT, wrapper STRING"
    local = pages.select("host", "html").mapInPandas(induce, schema).withColumn("part", F.col("part") % 32)
    near = local.groupBy("host", "part").applyInPandas(combine, schema)
    return near.groupBy("host").applyInPandas(combine, schema).select("host", "wrapper")


def extract_text(pages: DataFrame) -> DataFrame:
    """Main text of every page: page_id, url, text, n_chars.

    ``pages`` has page_id, url and html. Null and empty pages have an empty
    text. Pages without a readable host share one wrapper. On a host whose pages
    are copies of one another, or that has fewer than four, no text counts as
    template.
    Character references are decoded; repeated rows and null ids are kept.
    """
    host = F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]*)", 1))
    pages = pages.select("page_id", "url", "html", host.alias("host"))

    def extract(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in filter(len, batches):
            texts = [_wrapper(w).text(h) if h and w else "" for h, w in zip(batch["html"], batch["wrapper"])]
            yield pd.DataFrame({"page_id": batch["page_id"], "url": batch["url"], "text": texts, "n_chars": [len(t) for t in texts]})

    return (
        pages.join(materialize(learn_wrappers(pages)), "host", "left")
        .select("page_id", "url", "html", "wrapper")
        .mapInPandas(extract, "page_id BIGINT, url STRING, text STRING, n_chars BIGINT")
    )


def run_extract_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of all pages."""
    return extract_text(read_table(spark, data_dir, "pages"))
