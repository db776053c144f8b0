"""Main text of web pages by removing site templates.

What a site puts around its articles recurs from page to page. Every element outside an
article is hashed twice: with all it contains, and by its structure alone (tags and classes), since
a menu or an advert keeps its form when its words change. Spark counts on how many
different pages of a host each hash occurs, and elements that recur are deleted,
however many pages the host has. Never deleted are an article, what it contains and what
contains it. On a page without article tags the smallest element that holds half of the text takes that part;
it goes only if it recurs word for word.

On sites with few pages little recurs. So elements that name themselves (menus, footers, adverts,
comments, ...) go as well, and text outside the article where there is one.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html import unescape
from typing import NamedTuple

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skyframe.session import saved

TOKEN = re.compile(r"""<!--.*?(?:-->|\Z)
    |<(?P<raw>script|style|title|textarea|iframe|noscript|xmp)\b[^>]*>.*?(?:</(?P=raw)\s*>|\Z)
    |<(?P<end>/?)(?P<tag>[a-z][^\s/>]*)(?P<attributes>(?:"[^"]*"|'[^']*'|[^"'>])*+|[^>]*+)>
    |<[!?/][^>]*>""", re.S | re.I | re.X)
ATTRIBUTE = re.compile(r"""\b(class|id|role|hidden|aria-label)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+)))?""", re.I)

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
BLOCKS = frozenset("""address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption
    figure footer form h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol p pre section summary table tbody td
    tfoot th thead tr ul""".split())
NO_TEXT = frozenset("head template svg object canvas audio video select option".split())
ASIDE = frozenset("nav footer aside form button menu dialog fieldset".split())
BOXES = frozenset("div section table ul ol dl details figure center header address nav footer aside form menu dialog fieldset".split())
SHAPE_TAGS = BLOCKS | {"a", "img", "input", "button"}
CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
# A class, id or role made of these words alone marks what is not the article.
MARKS = frozenset("""ad ads adv advert adverts advertisement advertising sponsor sponsored promo promotion banner navigation nav navbar menu
    breadcrumb breadcrumbs sidebar complementary footer contentinfo header masthead topbar cookie cookies consent gdpr notice
    notification alert popup modal overlay newsletter subscribe signup login search share sharing social related recommended
    comment comments respond disqus replies reply pagination pager toolbar widget widgets skip hidden""".split())
NEUTRAL = frozenset("site page main top bottom left right box bar block list section area wrapper container inner links link buttons form".split())
COMMENTS = frozenset("comment comments respond disqus replies reply".split())
ARTICLE_MARKS = frozenset("comment comments reply ad advert sponsored".split())
MARK_WORDS = re.compile(r"[a-z]+")
PAGE_TYPE = ("blocks array<struct<text: string, article: int, named: boolean, boxes: array<int>>>, "
             "boxes array<struct<same: long, shape: long>>")
BLOCK_LIST = pa.list_(pa.struct([("text", pa.string()), ("article", pa.int32()), ("named", pa.bool_()), ("boxes", pa.list_(pa.int32()))]))
BOX_LIST = pa.list_(pa.struct([("same", pa.int64()), ("shape", pa.int64())]))


class Block(NamedTuple):
    text: str
    article: int  # 2 in an article, 1 in main, else 0
    named: bool  # within an element that names itself as something else
    boxes: list[int]  # places of the elements around it


class Box(NamedTuple):
    same: int  # hash of all it contains; 0 if it holds an article
    shape: int  # hash of its structure; 0 if it holds an article


def names_itself(tag: str, attributes: str, article: int) -> bool:
    """Whether class, id or role say that an element is not the article."""
    if not attributes or tag in ("html", "body", "main"):
        return False
    for name, *values in ATTRIBUTE.findall(attributes):
        name = name.lower()
        if name == "hidden" and tag != "article":
            return True
        if name in ("hidden", "aria-label"):
            continue
        for value in "".join(values).lower().split():
            words = set(MARK_WORDS.findall(value))
            if tag == "article":
                found = words & ARTICLE_MARKS
            elif name == "id" and article:  # within an article most ids are anchors of its sections
                found = words & COMMENTS
            else:
                found = words & MARKS
            if found and words <= found | NEUTRAL:
                return True
    return False


def signed_hash(data: str) -> int:
    return xxhash.xxh64_intdigest(data.encode("utf-8", "replace")) - (1 << 63)


class Element(NamedTuple):
    tag: str
    silent: bool  # has no text to show
    article: int
    names: tuple[int, ...]  # elements around it, itself included, that name themselves
    boxes: tuple[int, ...]
    path: int
    start: int
    shapes: int


def read_page(html: str) -> tuple[list[Block], list[Box]]:
    """The page's text blocks, and its boxes outside articles."""
    blocks: list[tuple[str, int, tuple[int, ...], tuple[int, ...]]] = []
    boxes: list[Box] = []
    holders: set[int] = set()  # boxes that hold an article
    by_tag: list[bool] = []  # for every element that names itself, whether its tag does
    articles: list[tuple[int, ...]] = []
    paths: list[int] = []
    parts: list[str] = []
    stack = [Element("", False, 0, (), (), 0, 0, 0)]

    def flush() -> None:
        if parts:
            text = " ".join(unescape("".join(parts)).split())
            if text:
                blocks.append((text, stack[-1].article, stack[-1].names, stack[-1].boxes))
            parts.clear()

    def close(depth: int, at: int) -> None:
        while len(stack) > depth:
            if stack[-1].tag in BLOCKS:
                flush()
            done = stack.pop()
            if done.boxes != stack[-1].boxes:
                shape = " ".join(map(str, sorted(set(paths[done.shapes:]))))
                boxes[done.boxes[-1]] = Box(signed_hash(" ".join(html[done.start:at].split())), signed_hash(shape))

    at = 0
    for token in TOKEN.finditer(html):
        if token.start() > at and not stack[-1].silent:
            parts.append(html[at:token.start()])
        at = token.end()
        tag = (token["tag"] or "").lower()
        if not tag:
            continue
        if token["end"]:
            depth = next((d for d in range(len(stack) - 1, 0, -1) if stack[d].tag == tag), 0)
            if depth:
                close(depth, token.start())
            elif tag in BLOCKS:
                flush()
            continue
        if tag in VOID:
            if tag == "hr":
                flush()
            elif tag == "br" and not stack[-1].silent:
                parts.append(" ")
            continue
        if tag in BLOCKS:
            depth = next((d for d in range(len(stack) - 1, 0, -1) if stack[d].tag in BLOCKS), 0)
            if depth and (stack[depth].tag == "p" or stack[depth].tag in CLOSES.get(tag, ())):
                close(depth, token.start())
            flush()
        _, silent, article, names, around, path, _, _ = stack[-1]
        own_tag = tag in ASIDE or tag == "header" and article < 2
        if own_tag or names_itself(tag, token["attributes"], article):
            names = (*names, len(by_tag))
            by_tag.append(own_tag)
        elif tag == "article" or tag == "main":
            if tag == "article":
                articles.append(names)
            holders.update(around)
        article = max(article, {"article": 2, "main": 1}.get(tag, 0))
        shapes = len(paths)
        if tag in SHAPE_TAGS and not article:
            kind = " ".join(v.lower() for n, *values in ATTRIBUTE.findall(token["attributes"] or "") if n.lower() == "class" for v in values)
            path = xxhash.xxh32_intdigest(f"{path} {tag} {re.sub('[0-9]+', '', kind)}".encode("utf-8", "replace"))
            paths.append(path)
        if tag in BOXES and not article:
            around = (*around, len(boxes))
            boxes.append(Box(0, 0))
        stack.append(Element(tag, silent or tag in NO_TEXT, article, names, around, path, token.start(), shapes))
    if not stack[-1].silent:
        parts.append(html[at:])
    close(1, len(html))
    flush()
    # Where classes and ids claim every article of the page, they mean something else.
    wrong = set() if not articles or () in articles else {n for names in articles for n in names if not by_tag[n]}
    return ([Block(text, article, not wrong.issuperset(names), list(around)) for text, article, names, around in blocks],
            [Box(0, 0) if n in holders else box for n, box in enumerate(boxes)])


def article_text(blocks: list[Block], boxes: list[Box], template: set[int], names: bool = True) -> str:
    """The page's article, its blocks separated by an empty line, without boxes whose hash is in ``template``.

    With ``names`` also without elements that name themselves, and without text around an article.
    """
    if template:
        gone = {n for n, box in enumerate(boxes) if box.same in template}
        blocks = [b for b in blocks if gone.isdisjoint(b.boxes)]
        safe, kept = set(), set()
        if not any(b.article for b in blocks):
            sizes: Counter[int] = Counter()
            for b in blocks:
                for n in b.boxes:
                    sizes[n] += len(b.text)
            half = sum(len(b.text) for b in blocks) / 2
            main = max((n for n, size in sizes.items() if size >= half), default=None)  # of nested boxes the last opened
            safe = {boxes[main].shape} if main is not None else set()
            kept = {n for b in blocks if main is None or main in b.boxes for n in b.boxes}
        gone = {n for n, box in enumerate(boxes) if box.shape in template and box.shape not in safe and n not in kept}
        blocks = [b for b in blocks if gone.isdisjoint(b.boxes)]
    if names:
        blocks = [b for b in blocks if not b.named]
        inner = max((b.article for b in blocks), default=0)
        blocks = [b for b in blocks if b.article == inner]
    return "\n\n".join(b.text for b in blocks)


def settled(blocks: list[Block], boxes: list[Box]) -> tuple[list[Block], list[Box]]:
    """The same page for ``article_text`` with names; only the article itself where no template can change it, which saves moving the rest."""
    named = [b for b in blocks if not b.named]
    inner = max((b.article for b in named), default=0)
    article = [b for b in named if b.article == inner]
    if named and (not inner or any(boxes[n] != (0, 0) for b in article for n in b.boxes)):
        return blocks, boxes
    return [b._replace(boxes=[]) for b in article], []


def main_text(html: str | None, template: set[int]) -> str:
    """The text of one page, given the hashes of its site's template."""
    return article_text(*read_page(html or ""), template)


def page_boxes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(host, html) to (host, page, box): each different hash of a page's boxes."""
    for batch in batches:
        hosts, pages, found = [], [], []
        for host, html in zip(batch.column(0).to_pylist(), batch.column(1)):
            html = html.as_py() or ""
            boxes = {value for box in read_page(html)[1] for value in box} - {0}
            hosts += [host] * len(boxes)
            pages += [signed_hash(html)] * len(boxes)
            found += boxes
        yield pa.RecordBatch.from_arrays([pa.array(hosts, pa.string()), pa.array(pages, pa.int64()), pa.array(found, pa.int64())], names=["host", "page", "box"])


def page_templates(rows: DataFrame, least_pages: int) -> DataFrame:
    """``host, digest, template``: for each different page its boxes that are on at least ``least_pages`` of the host's different pages."""
    boxes = saved(rows.select("host", "html").mapInArrow(page_boxes, "host string, page long, box long").distinct(), "boxes")
    recurring = saved(boxes.groupBy("host", "box").agg(F.count(F.lit(1)).alias("pages")).where(F.col("pages") >= least_pages)
                      .select("host", "box"), "recurring-boxes")
    return saved(boxes.join(recurring, ["host", "box"]).groupBy("host", F.col("page").alias("digest"))
                 .agg(F.collect_list("box").alias("template")), "templates")


def extract_text(pages: DataFrame, url_col: str = "url", html_col: str = "html", least_pages: int = 5, names: bool = True) -> DataFrame:
    """``pages`` without the html and with ``text`` (empty if there is none).

    Elements that recur on ``least_pages`` different pages of a host are its template. Without ``names`` only they go.

    Character references are decoded, white space within a block becomes one
    space. A null html counts as empty, a null or odd url as one host of its own.
    """
    others = [c for c in pages.columns if c not in (html_col, "text")]
    host = F.lower(F.coalesce(F.regexp_extract(F.col(url_col).cast("string"), r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]*)", 1), F.lit("")))
    rows = pages.select(host.alias("host"), F.struct(*others).alias("page"), F.col(html_col).cast("string").alias("html"))
    kind = rows.schema["page"]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            htmls = [html or "" for html in batch.column(2).to_pylist()]
            found = [settled(*read_page(html)) if names else read_page(html) for html in htmls]
            blocks = pa.array([[b._asdict() for b in blocks] for blocks, _ in found], BLOCK_LIST)
            boxes = pa.array([[b._asdict() for b in boxes] for _, boxes in found], BOX_LIST)
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(map(signed_hash, htmls), pa.int64()), blocks, boxes],
                                             names=["host", "page", "digest", "blocks", "boxes"])

    def extracted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [article_text([Block(**b) for b in blocks.as_py()], [Box(**b) for b in boxes.as_py()], set(template.as_py() or ()), names)
                     for blocks, boxes, template in zip(*batch.columns[1:])]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.string())], names=["page", "text"])

    parsed = T.StructType([rows.schema["host"], kind, *T.StructType.fromDDL(f"digest long, {PAGE_TYPE}").fields])
    joined = rows.mapInArrow(read, parsed).join(page_templates(rows, least_pages), ["host", "digest"], "left").select("page", "blocks", "boxes", "template")
    return joined.mapInArrow(extracted, T.StructType([kind, T.StructField("text", T.StringType())])).select("page.*", "text")
