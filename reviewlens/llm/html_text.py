"""Main text of web pages by wrapper induction.

Pages of one host are aligned by simple tree matching.  Nodes whose text stays
the same from page to page are the host's template; what varies is content.
Elements that say what they are (menus, footers, adverts, forms) never count as
content, as their text may vary too.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html.parser import HTMLParser
from itertools import groupby

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.llm.tables import stored, table

RUN_PAGES = 32  # neighbouring pages of a host that are aligned with each other
MIN_PAGES = 5  # aligned with another one before a host gets a template
MIN_SHARE = 0.9  # of a host's aligned pages that show a template text

VOID = set("area base br col embed hr img input link meta source track wbr".split())
INLINE = set("a abbr b bdi bdo br cite code data del dfn em font i img ins kbd label mark q s samp small span strong sub sup time tt u var wbr".split())
SKIPPED = set("script style noscript template head title svg iframe nav footer aside form button select textarea dialog menu".split())
# Words of a class or id that name a part of the page which is not its article.
ROLES = set(
    "ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments cookie cookies disclaimer footer "
    "masthead menu nav navbar navigation newsletter notice notices pagination popup promo related share sharing sidebar "
    "social sponsor sponsored subscribe widget".split()
)
# Beside such words a role's name tells what the page has or lacks, as in no-sidebar and comments-open.
STATES = set("closed disabled enabled has hidden hide no not off on open with without".split())
# Inside a form, these show that it holds the whole page and not just its fields.
PAGE_PARTS = set("article aside footer h1 header main nav".split())
CLOSED_BY = {"p": {"body", "div", "article", "section", "main", "td", "li", "blockquote"}, "li": {"ul", "ol"}, "tr": {"table"}, "td": {"tr"}}


def _names_role(name: str) -> bool:
    """Whether a class or id says that its element is not part of the article."""
    words = set(re.split(r"[^a-z]+", name))
    return bool(words & ROLES) and not words & STATES


class Node:
    """An element with its own text pieces and child elements in page order."""

    __slots__ = ("tag", "label", "skipped", "items")

    def __init__(self, tag: str, attributes: dict[str, str | None]) -> None:
        names = f"{attributes.get('class') or ''} {attributes.get('id') or ''} {attributes.get('role') or ''}".lower().split()
        self.tag = tag
        self.label = f"{tag}.{(attributes.get('class') or '').strip()}"
        self.skipped = tag in SKIPPED or (tag not in ("html", "body") and any(map(_names_role, names)))
        self.items: list[Node | str] = []


class _TreeBuilder(HTMLParser):
    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.open = [Node("html", {})]

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "html":
            return
        if tag not in INLINE:  # a block ends an open paragraph; items, rows and cells end their like
            self._close("p", CLOSED_BY["p"])
        if tag in CLOSED_BY:
            self._close(tag, CLOSED_BY[tag])
        if tag in PAGE_PARTS:
            for around in self.open:
                if around.tag == "form":
                    around.skipped = False
        node = Node(tag, dict(attrs))
        self.open[-1].items.append(node)
        if tag not in VOID:
            self.open.append(node)

    def handle_endtag(self, tag: str) -> None:
        self._close(tag, set())

    def handle_data(self, data: str) -> None:
        self.open[-1].items.append(data)

    def _close(self, tag: str, within: set[str]) -> None:
        for at in range(len(self.open) - 1, 0, -1):
            if self.open[at].tag == tag:
                del self.open[at:]
                return
            if self.open[at].tag in within:
                return


def parse(html: str | None) -> Node:
    builder = _TreeBuilder()
    builder.feed(html or "")
    builder.close()
    return builder.open[0]


def blocks(root: Node) -> Iterator[tuple[str, str, bool]]:
    """(path, text, inside an article) of every block of text outside skipped elements, in page order."""
    # An explicit stack: pages may nest deeper than Python calls can.
    pieces: list[str] = []
    stack: list[tuple[Node, int, str, bool]] = [(root, 0, "", False)]
    while stack:
        node, at, path, article = stack.pop()
        while at < len(node.items):
            item = node.items[at]
            at += 1
            if isinstance(item, str):
                pieces.append(item)
            elif item.tag == "br":
                pieces.append(" ")
            elif not item.skipped and not (item.tag == "header" and not article):
                if item.tag not in INLINE and (text := " ".join("".join(pieces).split())):
                    yield path, text, article
                if item.tag not in INLINE:
                    pieces.clear()
                stack.append((node, at, path, article))
                inner = path if item.tag in INLINE else f"{path}/{item.label}"
                node, at, path, article = item, 0, inner, article or item.tag in ("article", "main")
            elif item.tag not in INLINE:
                if text := " ".join("".join(pieces).split()):
                    yield path, text, article
                pieces.clear()
        if node.tag not in INLINE:
            if text := " ".join("".join(pieces).split()):
                yield path, text, article
            pieces.clear()


def _key(*parts: str) -> int:
    return xxhash.xxh64_intdigest("\0".join(parts)) - (1 << 63)


def _matched_children(x: list, y: list, sizes: dict[tuple[int, int], int]) -> tuple[int, list[tuple[list, list]]]:
    """How many nodes below ``x`` and ``y`` match, and which of their children do, in order."""
    rows, columns, ends = x[2], y[2], ([], [])
    # Single nodes with equal labels at either end match in some best solution.
    for side, found in zip((0, -1), ends):
        at = 0
        step = -1 if side else 1
        while at < min(len(rows), len(columns)):
            c, d = rows[side + step * at], columns[side + step * at]
            if c[0] != d[0] or c[2] or d[2]:
                break
            found.append((c, d))
            at += 1
        rows, columns = (rows[:-at or None], columns[:-at or None]) if side else (rows[at:], columns[at:])
    best = [[0] * (len(columns) + 1)]
    for c in rows:
        above, row = best[-1], [0]
        for j, d in enumerate(columns):
            size = above[j] + sizes.get((id(c), id(d)), 1) if c[0] == d[0] else 0
            row.append(max(size, above[j + 1], row[j]))
        best.append(row)
    middle, i, j = [], len(rows), len(columns)
    while i and j:
        if best[i][j] == best[i - 1][j]:
            i -= 1
        elif best[i][j] == best[i][j - 1]:
            j -= 1
        else:
            i, j = i - 1, j - 1
            middle.append((rows[i], columns[j]))
    return best[-1][-1] + len(ends[0]) + len(ends[1]), [*ends[0], *middle[::-1], *ends[1][::-1]]


def match_trees(a: list, b: list) -> list[tuple[list, list]]:
    """Matched nodes of two trees of [label, key, children] by simple tree matching.

    Roots match if their labels do; children are matched in order so that as
    many nodes as possible are.  Trees may be deeper than Python calls can be.
    """
    if a[0] != b[0]:
        return []
    sizes: dict[tuple[int, int], int] = {}  # of matches, for pairs that both have children
    stack = [(a, b, False)]
    while stack:
        x, y, ready = stack.pop()
        if ready:
            sizes[id(x), id(y)] = 1 + _matched_children(x, y, sizes)[0]
            continue
        stack.append((x, y, True))
        inner = [d for d in y[2] if d[2]]
        stack += [(c, d, False) for c in x[2] if c[2] for d in inner if c[0] == d[0]]
    matched, open_pairs = [], [(a, b)]
    while open_pairs:
        x, y = open_pairs.pop()
        matched.append((x, y))
        open_pairs += _matched_children(x, y, sizes)[1]
    return matched


def block_tree(paths: list[str], keys: list[int]) -> list:
    """Tree of a page's blocks; neighbouring blocks of one path are one repeated node."""
    root: list = ["", 0, []]
    for path, run in groupby(zip(paths, keys), key=lambda x: x[0]):
        node = root
        for label in path.split("/")[1:]:
            if not node[2] or node[2][-1][0] != label or node[2][-1][1]:
                node[2].append([label, 0, []])
            node = node[2][-1]
        run_keys = [key for _, key in run]
        node[1] = run_keys[0] if len(run_keys) == 1 else _key(*map(str, run_keys))
    return root


def add_page(wrapper: list, page: list) -> None:
    """Align a page's tree with ``wrapper``, a tree of [label, pages by key, children], and add what it lacks.

    Every node of the wrapper counts the pages that show each text there.
    """
    place = {id(y): x for x, y in match_trees(wrapper, page)}
    stack = [(wrapper, page)]
    while stack:
        node, shown = stack.pop()
        if shown[1]:
            node[1][shown[1]] += 1
        at = 0
        for child in shown[2]:
            known = place.get(id(child))
            if known is None:
                known = [child[0], Counter(), []]
                node[2].insert(at, known)
                at += 1
            else:
                at = next(i for i, x in enumerate(node[2]) if x is known) + 1
            stack.append((known, child))


def shown_texts(wrapper: list) -> Counter:
    """For each key, the pages that show it in the same place; in the most common place if there are several."""
    most: Counter = Counter()
    stack = [wrapper]
    while stack:
        _, pages, children = stack.pop()
        for key, n in pages.items():
            most[key] = max(most[key], n)
        stack.extend(children)
    return most


def page_blocks(pages: DataFrame) -> DataFrame:
    """host, ``at`` (a hash of the page), and the paths and text keys of its blocks."""

    def outline(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [list(blocks(parse(html))) for html in batch.column("html").to_pylist()]
            paths = [[p for p, _, _ in page] for page in found]
            keys = [[_key(p, t) for p, t, _ in page] for page in found]
            columns = [pa.array(paths, pa.list_(pa.string())), pa.array(keys, pa.list_(pa.int64()))]
            yield pa.record_batch([batch.column("host"), batch.column("at"), *columns], names=["host", "at", "paths", "keys"])

    return pages.select("host", "at", "html").mapInArrow(outline, "host string, at long, paths array<string>, keys array<long>")


def host_templates(outlines: DataFrame) -> DataFrame:
    """(host, template): keys of the texts that nearly all pages of a host share in the same place.

    Hosts are read in sorted runs of at most ``RUN_PAGES`` pages, so a host of
    any size is spread over many tasks.  Pages whose blocks are all equal are
    copies and count once in a run.
    """

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        for host, own in groupby(rows, key=lambda row: row["host"]):
            while run := [row for _, row in zip(range(RUN_PAGES), own)]:
                pages = list({tuple(row["keys"]): row for row in run if row["keys"]}.values())
                wrapper: list = ["", Counter(), []]
                for page in pages:
                    add_page(wrapper, block_tree(page["paths"], page["keys"]))
                same = shown_texts(wrapper)
                same[0] = len(pages)
                yield pa.record_batch(
                    [pa.array([host] * len(same), pa.string()), pa.array(same.keys(), pa.int64()), pa.array(same.values(), pa.int64())],
                    names=["host", "key", "n"],
                )

    ordered = outlines.repartitionByRange("host", "at").sortWithinPartitions("host", "at")
    counted = ordered.mapInArrow(align, "host string, key long, n long").groupBy("host", "key").agg(F.sum("n").alias("n"))
    # Texts on too few pages for any template, most of them content, need not meet their host's other rows.
    counted = stored(counted.filter((F.col("key") == 0) | (F.col("n") > MIN_SHARE * MIN_PAGES)), "template-counts")
    aligned = counted.filter("key = 0").select("host", F.col("n").alias("pages")).filter(F.col("pages") > MIN_PAGES)
    constant = counted.filter("key != 0").join(aligned, "host").filter(F.col("n") >= MIN_SHARE * F.col("pages"))
    return constant.groupBy("host").agg(F.collect_set("key").alias("template"))


def main_text(found: list[tuple[str, str, bool]]) -> list[str]:
    """The texts inside articles, if there are any; all if the page's main heading stands outside, as the articles are teasers then."""
    inside = [(path, text) for path, text, article in found if article]
    headed = {article for path, _, article in found if re.search(r"/h1\b", path)}
    return [text for _, text in inside] if inside and headed != {False} else [text for _, text, _ in found]


def extract_text(pages: DataFrame) -> DataFrame:
    """page_id, url and ``text`` for every row of ``pages`` (page_id, url, html).

    A page with article or main elements keeps what lies in them, unless its
    main heading stands outside; any other page keeps its whole body, each
    without the template.  Blocks are joined by an empty line.  Pages may be of
    any length and depth.  Null, empty and unreadable pages have an empty text; pages without
    host share one template; repeated rows give equal texts.
    """
    host = F.coalesce(F.lower(F.regexp_extract("url", r"^[A-Za-z]+://([^/?#]*)", 1)), F.lit(""))
    known = pages.select("page_id", "url", "html", host.alias("host"))
    outlines = page_blocks(known.withColumn("at", F.xxhash64("page_id", "html")))
    templates = stored(host_templates(stored(outlines, "page-outlines")), "templates")

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = []
            for html, template in zip(batch.column("html").to_pylist(), batch.column("template").to_pylist()):
                template = set(template or ())
                texts.append("\n\n".join(main_text([x for x in blocks(parse(html)) if _key(*x[:2]) not in template])))
            yield pa.record_batch([batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string())], names=["page_id", "url", "text"])

    kind = pages.schema["page_id"].dataType.simpleString()
    joined = known.join(templates, "host", "left").select("page_id", "url", "html", "template")
    return joined.mapInArrow(extract, f"page_id {kind}, url string, text string")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page and its length in characters."""
    return extract_text(table(spark, data_dir, "pages")).withColumn("n_chars", F.length("text").cast("long"))
