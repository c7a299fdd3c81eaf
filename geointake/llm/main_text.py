"""Extract the main text of web pages with a style tree for each site.

Pages of one host are laid over each other: every element path becomes a node of the
site's tree, with the contents it had on each page.  A node whose content repeats from
page to page, or is mostly links, is part of the site's frame and has low importance; one
whose content differs is what readers come for.  What an element is called (a class
"sidebar") lowers its importance.  A page that marks its article is cut to that.  Branches of low importance are cut from every page.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geointake.llm.url_filter import lower_ascii, url_part
from geointake.session import new_work_dir
from geointake.sources.tables import read_table

LEAST_IMPORTANCE = 0.3
NAMED_IMPORTANCE = 0.5  # of elements named as frame, as a share of what their contents give

# A comment, an element whose content is never text, a declaration, or a tag.
MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<svg(?=[\s/>])[^>]*+(?<=/)>"
    r"|<(?P<raw>script|style|template|noscript|svg|iframe|textarea|select|title)(?=[\s/>])[^>]*+>.*?(?:</(?P=raw)\s*>|\Z)"
    r"|<[!?][^>]*+>"
    r"|<(?P<end>/?)(?P<tag>[a-z][^\s/>]*+)(?P<attributes>(?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+)>"
    r"|</?[a-z][^>]*+>",
    re.I | re.S,
)
ATTRIBUTE = re.compile(r"([^\s=/>\"']+)(?:\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+)))?")
NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
NOT_SHOWN = re.compile(r"display\s*:\s*none", re.I)

# Elements that run within a line of text.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd mark q rp rt ruby s samp small span strike strong"
    " sub sup time tt u var wbr br img input source track embed param".split()
)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
CLOSES_P = frozenset(
    "address article aside blockquote details div dl fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 header hr main"
    " menu nav ol p pre section table ul".split()
)
SIBLINGS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}}

FRAME_TAGS = frozenset("nav footer aside form head menu button dialog".split())
ARTICLE_TAGS = frozenset("article main".split())
FRAME_NAMES = frozenset(
    "ad ads advert adverts advertisement advertising banner sponsor sponsored promo promotion cookie cookies consent gdpr notice"
    " notices alert popup modal overlay newsletter subscribe subscription signup login sidebar menu menus nav navbar navigation"
    " breadcrumb breadcrumbs masthead footer comment comments disqus reply replies respond share sharing social related"
    " recommended pagination pager widget widgets toolbar search form".split()
)
# Words that say nothing beside one of these, as in "share-buttons".
NEUTRAL_NAMES = frozenset("area bar block box button buttons container form icons inner link links list outer panel section top bottom wrap wrapper".split())
FRAME_ROLES = frozenset("navigation banner contentinfo complementary search form menu menubar dialog alert alertdialog".split())


WITHIN_ARTICLE = frozenset("article held part doubt".split())


class Block(NamedTuple):
    path: str
    # By the elements around it: frame, article, plain, named (a class or id sounds like frame),
    # held (an article within such an element), part (such an element within an article) or
    # doubt (within an article, one word among others of a class or id sounds like frame).
    kind: str
    text: str
    link_chars: int


def _kind(tag: str, attributes: str, around: str) -> tuple[str, str]:
    """(name within the path, kind) of an element."""
    label, role, hidden, hints, surely = tag, False, False, False, False
    for key, *values in ATTRIBUTE.findall(attributes) if attributes else ():
        key, value = key.lower(), next(filter(None, values), "")
        role |= key == "role" and value.lower() in FRAME_ROLES
        hidden |= key == "hidden" or (key == "aria-hidden" and value.lower() == "true") or (key == "style" and bool(NOT_SHOWN.search(value)))
        if key in ("class", "id"):
            label += f".{re.sub(r'[0-9]+', '', value)}"
            for name in value.split():
                words = {x.lower() for x in NAME_PART.findall(name)}
                sounds = words & FRAME_NAMES or (around not in WITHIN_ARTICLE and "header" in words)
                hints |= bool(sounds)
                surely |= bool(sounds) and words <= FRAME_NAMES | NEUTRAL_NAMES | {"header"}
    inside = around in WITHIN_ARTICLE
    frame = tag in FRAME_TAGS or role or hidden or (tag == "header" and not inside)
    if around == "frame" or (frame and tag not in ("html", "body", "main")):
        return label, "frame"
    if tag in ARTICLE_TAGS:
        return label, {"plain": "article", "named": "held"}.get(around, around)
    if hints and tag not in ("html", "body"):
        return label, "named" if not inside else "part" if surely or around == "part" else "doubt"
    return label, around


def kept_kinds(found: list[Block]) -> set[str]:
    """The kinds of blocks that a page's main text may have.

    That is the article alone, if it is no shorter than the plain text around it.  Parts named as frame belong
    to the article if they are most of it, and articles in elements named as frame count where there are no others.
    """
    size = Counter()
    for block in found:
        size[block.kind] += len(block.text)
    kinds = {"article", "doubt"} if size["article"] else {"held", "doubt"}
    if size["part"] > sum(size[k] for k in kinds):
        kinds |= {"held", "part"}
    marked = sum(size[k] for k in kinds)
    return kinds if marked and marked >= size["plain"] else kinds | {"plain", "named"}


def blocks(page: str) -> Iterator[Block]:
    """The page's blocks of text in order, each with the path of elements that holds it."""
    stack: list[tuple[str, str, str]] = [("", "", "plain")]  # tag, path, kind
    parts: list[str] = []
    links = link_chars = at = 0

    def flush() -> Iterator[Block]:
        nonlocal link_chars
        text = " ".join(html.unescape("".join(parts)).split())
        if text:
            yield Block(stack[-1][1], stack[-1][2], text, link_chars)
        parts.clear()
        link_chars = 0

    for found in MARKUP.finditer(page):
        if found.start() > at:
            parts.append(page[at : found.start()])
            link_chars += (found.start() - at) * (links > 0)
        at, tag = found.end(), (found["tag"] or "").lower()
        if not tag:
            continue
        if tag in INLINE and not (tag == "span" and found["attributes"] and _kind(tag, found["attributes"], stack[-1][2])[1] in ("frame", "named", "part", "doubt")):
            if tag == "br":
                parts.append(" ")
            elif tag == "a":
                links = 0 if found["end"] else 1
            if not (tag == "span" and found["end"] and stack[-1][0] == "span"):
                continue
        yield from flush()
        if found["end"]:
            depth = next((i for i in range(len(stack) - 1, 0, -1) if stack[i][0] == tag), 0)
            if depth:
                del stack[depth:]
            continue
        if tag in CLOSES_P and stack[-1][0] == "p":
            stack.pop()
        while stack[-1][0] in SIBLINGS.get(tag, ()):
            stack.pop()
        if tag not in VOID:
            label, kind = _kind(tag, found["attributes"], stack[-1][2])
            stack.append((tag, f"{stack[-1][1]}/{label}", kind))
    parts.append(page[at:])
    yield from flush()


NODES = "host string, page string, path string, kind string, content long, chars long, link_chars long"


def _nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each page's nodes: all text at one path, as a hash."""
    from xxhash import xxh3_64_intdigest

    for batch in batches:
        rows = []
        for host, digest, page in zip(*(c.to_pylist() for c in batch.columns)):
            nodes: dict[tuple[str, str], list] = {}
            for block in blocks(page or ""):
                node = nodes.setdefault((block.path, block.kind), [0, 0, 0])
                node[0] = xxh3_64_intdigest(block.text, node[0])
                node[1] += len(block.text)
                node[2] += min(block.link_chars, len(block.text))
            rows += [(host, digest, *key, value[0] - 2**63, *value[1:]) for key, value in nodes.items()]
        kinds = [pa.string()] * 4 + [pa.int64()] * 3
        names = [x.split()[0] for x in NODES.split(", ")]
        yield pa.record_batch([pa.array(c, k) for c, k in zip(list(zip(*rows)) or [()] * 7, kinds)], names)


def style_tree(pages: DataFrame) -> DataFrame:
    """(host, path, kind, importance) of every node of every site's tree.

    ``pages`` has ``host`` and ``html``.  Importance is 0 for frame elements and 1
    within an article.  Elsewhere, and in parts of an article whose names leave doubt, it is the entropy of the node's contents over the site's
    different pages, 1 if no content repeats, times the share of text that isn't links, and
    lower for elements named as frame.
    """
    nodes = pages.select("host", F.md5("html").alias("page"), "html").mapInArrow(_nodes, NODES)
    # Copies of a whole page say nothing about the frame: they count once.
    contents = nodes.groupBy("host", "path", "kind", "content").agg(
        F.approx_count_distinct("page", 0.02).cast("double").alias("n"), F.sum("chars").alias("chars"), F.sum("link_chars").alias("link_chars"))
    tree = contents.groupBy("host", "path", "kind").agg(
        F.sum("n").alias("pages"), F.sum(F.expr("n * ln(n)")).alias("repeats"),
        (F.sum("link_chars") / F.sum("chars")).alias("links"))
    entropy = F.when(F.col("pages") > 1, 1 - F.col("repeats") / (F.col("pages") * F.ln("pages"))).otherwise(1.0)
    plain = entropy * (1 - F.col("links"))
    return tree.select(
        "host", "path", "kind",
        F.when(F.col("kind") == "frame", 0.0).when(F.col("kind").isin("plain", "doubt"), plain)
        .when(F.col("kind") == "named", plain * NAMED_IMPORTANCE).otherwise(1.0).alias("importance"))


def extract_main_text(pages: DataFrame, url: str = "url", page: str = "html") -> DataFrame:
    """Add ``text`` and ``n_chars`` to every row of ``pages``, replacing columns of these names.

    Blocks stay in page order, one to a line; character references are decoded and white
    space is one space.  A null or empty page, or one of frame alone, has an empty text.
    Pages without a host form a site of their own.  Repeated rows stay.
    """
    spark = pages.sparkSession
    path = f"{new_work_dir(spark, 'main_text')}/cut"
    kept = [c for c in pages.columns if c.lower() not in ("text", "n_chars")]
    rows = pages.select(
        F.struct(*[F.col(f"`{c}`") for c in kept]).alias("row"), F.col(page).alias("html"), lower_ascii(url_part(F.col(url), 1)).alias("host"))
    # Frame elements are never kept, so only the tree's own decisions travel to the pages.
    style_tree(rows.select("host", "html")).where((F.col("importance") < LEAST_IMPORTANCE) & (F.col("kind") != "frame")).groupBy("host").agg(
        F.collect_set(F.concat("kind", F.lit(" "), "path")).alias("cut")).write.parquet(path)

    @F.udf("string", useArrow=True)
    def main_text(source: str | None, cut: list[str] | None) -> str:
        low = set(cut or ())
        found = list(blocks(source or ""))
        kinds = kept_kinds(found)
        return "\n".join(b.text for b in found if b.kind in kinds and f"{b.kind} {b.path}" not in low)

    # Stored, so that Spark knows its size and sends it to the pages where it is small.
    joined = rows.join(spark.read.parquet(path), "host", "left").withColumn("text", main_text("html", "cut"))
    return joined.select("row.*", "text", F.length("text").cast("long").alias("n_chars"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return extract_main_text(read_table(spark, data_dir, "pages")).select("page_id", "url", "text", "n_chars")
