"""Main text of web pages, with the host's template taken out.

Pages of a host are aligned with one reference page of that host by simple tree
matching, the largest match of two ordered trees that keeps labels and order. Text
that stands in the same node of nearly all different pages is template; nodes whose
text varies hold content. Of these, menus, adverts, forms, comments and the like are
known by their elements and class names.
"""

import html
import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from backbeat.llm.arrays import chunks
from backbeat.llm.url_reputation import url_host
from backbeat.sources.tables import table_path

#: Template text stands in this share of a host's different articles, and in so many.
TEMPLATE_SHARE = 0.9
TEMPLATE_PAGES = 10
#: Hosts (about 1 KB each) and template texts broadcast at most; more are joined by shuffle.
MAX_BROADCAST_HOSTS = 50_000

#: Elements nested deeper than this hang on the last element above it.
DEEPEST = 200

INLINE = set("a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr br img".split())
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
RAW = set("iframe noembed noframes script style template textarea title".split())
LEFT_OUT = set("aside button dialog footer form head iframe menu nav noscript script select style svg template textarea title".split())
#: Words of a class, id or role that mark what is not part of the article.
LEFT_OUT_NAMES = set(
    "ad ads advert advertisement adverts advertising alert banner breadcrumb breadcrumbs comment comments consent"
    " cookie cookies disqus footer masthead menu modal nav navbar navigation newsletter notice notices pagination"
    " popup promo promoted promotion related replies share sharing sidebar social sponsor sponsored subscribe toolbar widget".split()
)
_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*)((?:\"[^\"]*\"|'[^']*'|[^>])*+)>", re.S
)
_NAMES = re.compile(r"""(?:^|\s)(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.I)


@dataclass
class Node:
    """An element: its tag and names, its own text blocks and its children."""

    tag: str
    names: frozenset[str] = frozenset()
    children: list["Node | str"] = field(default_factory=list)


def parse(source: str) -> Node:
    """Tree of a page's block elements. Text between them is a block with its
    character references decoded and white space as single spaces. Elements may be nested
    to any depth, but the tree has at most DEEPEST levels above its leaves."""
    root = Node("html")
    stack, text, at = [root], [], 0

    def flush() -> None:
        block = " ".join(html.unescape("".join(text)).split())
        if block:
            stack[min(len(stack), DEEPEST) - 1].children.append(block)
        text.clear()

    while token := _TOKEN.search(source, at):
        text.append(source[at : token.start()])
        at = token.end()
        if not token[2]:
            continue
        tag, closing = token[2].lower(), bool(token[1])
        if tag in RAW and not closing:
            end = re.compile(rf"</{re.escape(tag)}\s*>", re.I).search(source, at)
            at = end.end() if end else len(source)
            continue
        names = frozenset(re.split(r"[^a-z0-9]+", " ".join(_NAMES.findall(token[3])).lower())) if token[3] else frozenset()
        if tag in INLINE and not names & LEFT_OUT_NAMES and not (closing and any(n.tag == tag for n in stack)):
            if tag == "br":
                text.append(" ")
            continue
        flush()
        if closing:
            if any(node.tag == tag for node in islice(stack, 1, None)):
                while stack.pop().tag != tag:
                    pass
            continue
        if tag not in INLINE and stack[-1].tag in ("p", tag) and tag in ("p", "li", "dt", "dd", "tr", "td", "th", "option") or stack[-1].tag == "p" and tag not in INLINE:
            stack.pop()
        node = Node(tag, names)
        stack[min(len(stack), DEEPEST) - 1].children.append(node)
        if tag not in VOID:
            stack.append(node)
    text.append(source[at:])
    flush()
    return root


def _articles(node: Node, tag: str) -> list[Node]:
    """The outermost elements with a tag that are not left out."""
    if node.tag == tag:
        return [node]
    return [a for c in node.children if isinstance(c, Node) and not _left_out(c, False) for a in _articles(c, tag)]


def _left_out(node: Node, inside: bool) -> bool:
    return node.tag in LEFT_OUT or bool(node.names & LEFT_OUT_NAMES) or (node.tag == "header" and not inside)


def content(root: Node) -> list[tuple[int, str]]:
    """Text blocks of the article with the hash of each one's place and text."""
    tops = _articles(root, "article") or _articles(root, "main") or [root]
    found = []

    def walk(node: Node, path: str, inside: bool) -> None:
        for child in node.children:
            if isinstance(child, str):
                found.append((_hash(path, child), child))
            elif not _left_out(child, inside):
                walk(child, f"{path}/{child.tag}", inside)

    for top in tops:
        walk(top, top.tag, top is not root)
    return found


def _hash(path: str, text: str) -> int:
    data = f"{path}\0{text}".encode("utf-8", "replace")
    return zlib.crc32(data) << 31 | zlib.adler32(data) >> 1


def outline(root: Node) -> tuple[list[int], list[str], list[int]]:
    """The article as depth, tag and text hash (0 for elements) of each node."""
    tops = _articles(root, "article") or _articles(root, "main") or [root]
    depths, tags, texts = [], [], []

    def walk(node: Node, path: str, depth: int, inside: bool) -> None:
        depths.append(depth), tags.append(node.tag), texts.append(0)
        for child in node.children:
            if isinstance(child, str):
                depths.append(depth + 1), tags.append("#"), texts.append(_hash(path, child))
            elif not _left_out(child, inside):
                walk(child, f"{path}/{child.tag}", depth + 1, inside)

    for top in tops:
        walk(top, top.tag, 0, top is not root)
    return depths, tags, texts


def _tree(depths: list[int], tags: list[str], texts: list[int]) -> tuple:
    """(tag, text, children) of an outline under one root."""
    stack = [("", 0, [])]
    for depth, tag, text in zip(depths, tags, texts, strict=True):
        del stack[depth + 1 :]
        node = (tag, text, [])
        stack[-1][2].append(node)
        stack.append(node)
    return stack[0]


def match(one: tuple, other: tuple) -> tuple[int, list[int]]:
    """Size of the largest match of two trees and the texts that both have in
    matched nodes; of matches of one size, one with most equal texts.

    Equal children at either end match each other, and so do leading leaves with
    one tag; neither can make the match smaller. Only the rest needs the table.
    """
    if one[0] != other[0]:
        return 0, []
    if one[1] or other[1]:
        return 1, [one[1]] if one[1] == other[1] else []
    a, b, size, same = one[2], other[2], 1, []
    start, end = 0, 0
    while start < min(len(a), len(b)) and a[start] == b[start]:
        start += 1
    while end < min(len(a), len(b)) - start and a[-1 - end] == b[-1 - end]:
        end += 1
    for node in [*a[:start], *a[len(a) - end :]]:
        more, texts = _all(node)
        size, same = size + more, same + texts
    a, b = a[start : len(a) - end], b[start : len(b) - end]
    plain = lambda node: all(not leaf[2] for leaf in node[2])
    while a and b and a[0][0] == b[0][0] and len(a[0][2]) == len(b[0][2]) <= 1 and plain(a[0]) and plain(b[0]):
        more, texts = match(a[0], b[0])
        size, same, a, b = size + more, same + texts, a[1:], b[1:]
    # cells hold the size of the match, its number of equal texts, and these texts
    best = [(0, 0, ())] * (len(b) + 1)
    for x in a:
        row = [(0, 0, ())]
        for j, y in enumerate(b):
            here = max(best[j + 1], row[j], key=lambda cell: cell[:2])
            if x[0] == y[0]:
                more, texts = match(x, y)
                joined = (best[j][0] + more, best[j][1] + len(texts))
                if joined > here[:2]:
                    here = (*joined, (best[j][2], texts))
            row.append(here)
        best = row
    size, _, chain = size + best[-1][0], *best[-1][1:]
    while chain:
        chain, texts = chain
        same = same + texts
    return size, same


def _all(node: tuple) -> tuple[int, list[int]]:
    size, texts = 1, [node[1]] if node[1] else []
    for child in node[2]:
        more, own = _all(child)
        size, texts = size + more, texts + own
    return size, texts


OUTLINE = "host string, page long, depths array<int>, tags array<string>, texts array<long>"


def _outlines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = pa.schema(
        [("host", pa.string()), ("page", pa.int64()), ("depths", pa.list_(pa.int32())), ("tags", pa.list_(pa.string())), ("texts", pa.list_(pa.int64()))]
    )
    for batch in chunks(batches, "html"):
        rows = []
        for host, source in zip(batch.column("host").to_pylist(), batch.column("html").to_pylist(), strict=True):
            depths, tags, texts = outline(parse(source))
            rows.append({"host": host, "page": hash(tuple(texts)), "depths": depths, "tags": tags, "texts": texts})
        yield pa.RecordBatch.from_pylist(rows, schema)


def _constant(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts that a page shares with its host's reference in matched nodes."""
    for batch in batches:
        shared = []
        for row in batch.to_pylist():
            page = _tree(row["depths"], row["tags"], row["texts"])
            reference = row["reference"]
            shared.append(match(page, _tree(reference["depths"], reference["tags"], reference["texts"]))[1])
        yield pa.RecordBatch.from_arrays(
            [batch.column("host"), batch.column("page"), pa.array(shared, pa.list_(pa.int64()))], ["host", "page", "texts"]
        )


def _small(table: DataFrame) -> DataFrame:
    """The table, marked for broadcast when it has few enough rows."""
    return F.broadcast(table) if table.count() <= MAX_BROADCAST_HOSTS else table


def host_templates(pages: DataFrame) -> DataFrame:
    """``host`` and ``template``, the hashes of its template texts, for the hosts
    that have any. Pages with one article count once, so copies make no template."""
    hosted = pages.where("html is not null").select(url_host(F.col("url")).alias("host"), "html")
    outlines = hosted.mapInArrow(_outlines, OUTLINE)
    reference = F.struct("depths", "tags", "texts")
    references = _small(
        outlines.groupBy("host").agg(F.min_by(reference, "page").alias("reference"), F.approx_count_distinct("page").alias("n"))
        .where(F.col("n") >= TEMPLATE_PAGES * 0.8).drop("n").checkpoint()
    )
    aligned = (
        outlines.join(references, "host")
        .mapInArrow(_constant, "host string, page long, texts array<long>").checkpoint()
    )
    articles = aligned.select("host", "page").distinct().groupBy("host").agg(F.count(F.lit(1)).alias("articles"))
    return (
        aligned.select("host", "page", F.explode("texts").alias("text")).distinct()
        .groupBy("host", "text").agg(F.count(F.lit(1)).alias("n"))
        .join(articles, "host")
        .where((F.col("n") >= TEMPLATE_PAGES) & (F.col("n") >= TEMPLATE_SHARE * F.col("articles")))
        .groupBy("host").agg(F.collect_list("text").alias("template"))
    )


def extract_text(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url``, ``text`` and ``n_chars`` of every row of ``pages``.

    ``text`` joins the article's blocks by an empty line, in page order; it is
    empty for null or empty html. Rows that repeat are extracted alike; a null url
    counts as the empty host. Other columns are ignored.
    """
    templates = _small(host_templates(pages).checkpoint())
    hosted = pages.select("page_id", "url", "html", url_host(F.col("url")).alias("host")).join(templates, "host", "left")

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches, "html"):
            texts = []
            for source, template in zip(batch.column("html").to_pylist(), batch.column("template").to_pylist(), strict=True):
                known = set(template or ())
                texts.append("\n\n".join(block for key, block in content(parse(source or "")) if key not in known))
            yield pa.RecordBatch.from_pydict(
                {
                    "page_id": batch.column("page_id"),
                    "url": batch.column("url"),
                    "text": pa.array(texts, pa.string()),
                    "n_chars": pa.array(map(len, texts), pa.int64()),
                }
            )

    kind = pages.schema["page_id"].dataType.simpleString()
    return hosted.select("page_id", "url", "html", "template").mapInArrow(
        extract, f"page_id {kind}, url string, text string, n_chars long"
    )


def run_html_extraction(spark: SparkSession, root: str) -> DataFrame:
    """Main text of the whole ``pages`` table."""
    return extract_text(spark.read.parquet(table_path(spark, root, "pages")))
