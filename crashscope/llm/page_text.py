"""The main text of web pages, without site templates and page furniture."""

import re
from collections import defaultdict
from html.parser import HTMLParser
from itertools import accumulate

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashscope.operators import kept

#: Elements that never hold the article.
FURNITURE = set("head nav footer aside form button select dialog menu script style template noscript iframe object svg canvas".split())
#: Words in a class, id or role that mark menus, notices, adverts, sidebars, forms and reader comments.
MARKS = set(
    "ad ads advert adverts advertisement alert banner breadcrumb breadcrumbs comment comments complementary "
    "consent contentinfo cookie cookies dialog disqus footer menu modal nav navbar navigation newsletter notice "
    "popup promo related respond search share sharing sidebar social sponsor sponsored subscribe widget".split())
#: First words of names that describe a page's layout (has-sidebar), and last words of names of content (search-results).
LAYOUT, CONTENT = set("has is no with without".split()), set("article body content main post results text".split())
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
BLOCK = set(
    "address article aside blockquote body caption dd details div dl dt fieldset figcaption figure footer form h1 h2 "
    "h3 h4 h5 h6 header hgroup hr html legend li main nav ol option p pre section summary table tbody td tfoot th "
    "thead title tr ul".split())
#: An opening tag of the key ends an open element of these names.
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}}
#: Stands for all elements that end the search for an element to close.
BOUNDS = "*"
SPACE = re.compile(r"\s+")


def _signed(value: int) -> int:
    """An unsigned 64-bit number as Spark's long."""
    return value - (1 << 64) if value >> 63 else value


def _marks_furniture(value: str) -> bool:
    """Whether one of the names in a class, id or role is that of page furniture."""
    names = [re.findall("[a-z]+", name) for name in value.lower().split()]
    return any(MARKS & set(words) and words[0] not in LAYOUT and words[-1] not in CONTENT for words in names)


class _Page(HTMLParser):
    """Collects a page's text blocks, and the elements as a hash with the range of blocks that they hold."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.blocks: list[tuple[str, bool]] = []
        self.elements: list[tuple[int, int, int]] = []
        self.depths: dict[str, list[int]] = defaultdict(list)
        self.open = [["", False, False, xxhash.xxh64(), 0]]
        self.words: list[str] = []
        self.has_article = False

    def end_block(self):
        """End the block of text that is being read, unless the parser is in furniture within it."""
        if self.open[-1][1]:
            return
        text = SPACE.sub(" ", "".join(self.words)).strip()
        self.words = []
        if text:
            self.open[-1][3].update(text.encode("utf-8", "replace"))
            self.blocks.append((text, self.open[-1][2]))

    def handle_starttag(self, tag, attrs):
        if tag in BLOCK:
            self.end_block()
            around = self.depths[BOUNDS]
            if around and self.open[around[-1]][0] in ENDS.get(tag, set()) | {"p"}:
                self.close_from(around[-1])
        if tag in VOID:
            self.words.append(" " if tag == "br" else "")
            return
        within = self.open[-1][2] or tag in ("article", "main")
        hidden = any(name == "hidden" or (name, value) == ("aria-hidden", "true") for name, value in attrs)
        marked = tag not in ("html", "body", "article", "main") and any(
            _marks_furniture(value) for name, value in attrs if value and name in ("class", "id", "role"))
        out = self.open[-1][1] or tag in FURNITURE or tag == "header" and not within or marked or hidden
        self.has_article |= within and not out
        for name in (tag, BOUNDS) if tag in BLOCK | FURNITURE else (tag,):
            self.depths[name].append(len(self.open))
        self.open.append([tag, out, within, xxhash.xxh64(tag.encode()), len(self.blocks)])

    def close_from(self, depth):
        """Close the open elements from ``depth`` on; each hash covers the element's name and text."""
        while len(self.open) > depth:
            if self.open[-1][0] in BLOCK:
                self.end_block()
            tag, _, _, digest, first = self.open.pop()
            for name in (tag, BOUNDS) if tag in BLOCK | FURNITURE else (tag,):
                self.depths[name].pop()
            value = digest.intdigest()
            if len(self.blocks) > first:
                self.open[-1][3].update(value.to_bytes(8, "big"))
                self.elements.append((_signed(value), first, len(self.blocks)))

    def handle_endtag(self, tag):
        if tag in BLOCK:
            self.end_block()
        if self.depths[tag]:
            self.close_from(self.depths[tag][-1])

    def handle_data(self, data):
        if not self.open[-1][1]:
            self.words.append(data)


def text_blocks(html: str) -> tuple[list[str], list[tuple[int, int, int]]]:
    """The page's blocks of text in order, and the elements that hold them.

    An element is its hash, its first block and the block after its last. Page furniture is left out. If
    the page has an article or main element, so is all that is outside.
    """
    page = _Page()
    page.feed(html)
    page.close()
    page.close_from(1)
    page.end_block()
    stay = [within or not page.has_article for _, within in page.blocks]
    place = [*accumulate(map(int, stay), initial=0)]
    elements = [(value, place[first], place[end]) for value, first, end in page.elements if place[first] < place[end]]
    return [text for (text, _), kept_block in zip(page.blocks, stay) if kept_block], elements


def main_text(pages: DataFrame, id_column: str = "page_id", url_column: str = "url", html_column: str = "html",
              template_share: float = 0.5, least_pages: int = 20) -> DataFrame:
    """``(id_column, url_column, text, n_chars)`` for every row of ``pages``.

    ``text`` holds the article's blocks in page order, joined by line ends; white space inside a block
    is one space and character references are decoded. Menus, headers, footers, sidebars, notices,
    adverts, forms, scripts, styles and reader comments are left out by their element or its class, id
    or role. So is every element that recurs, with the same text, on at least ``template_share`` of a
    host's pages and on ``least_pages`` or more. Pages with the same blocks are copies of one article and
    count once, so that copies don't make an article a template.

    Null, empty and textless pages have an empty text. Pages without a host in their url share no
    templates. Repeated rows keep a row each; an empty table gives an empty result.
    """
    kind = pa.list_(pa.struct([("hash", pa.int64()), ("first", pa.int32()), ("end", pa.int32())]))

    def batches(parts):
        for rows in parts:
            found = [text_blocks(html or "") for html in rows.column(2).to_pylist()]
            blocks = pa.array([texts for texts, _ in found], pa.list_(pa.string()))
            elements = pa.array([[dict(zip(("hash", "first", "end"), e)) for e in page] for _, page in found], kind)
            articles = [_signed(xxhash.xxh64_intdigest("\n".join(texts).encode("utf-8", "replace"))) for texts, _ in found]
            yield pa.RecordBatch.from_arrays([rows.column(0), rows.column(1), pa.array(articles, pa.int64()), blocks, elements],
                                             ["id", "url", "article", "blocks", "elements"])

    types = f"id {pages.schema[id_column].dataType.simpleString()}, url string, article long, blocks array<string>, elements array<struct<hash: bigint, first: int, end: int>>"
    parsed = pages.select(id_column, F.col(url_column).cast("string"), html_column).mapInArrow(batches, types)
    host = F.lower(F.regexp_extract("url", r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1))
    parsed = kept(parsed.withColumn("host", F.nullif(host, F.lit(""))), "blocks")

    articles = parsed.where("host is not null").select("host", "article", F.explode(F.array_distinct("elements.hash")).alias("element"))
    recurring = articles.distinct().groupBy("host", "element").count()
    sizes = parsed.groupBy("host").agg(F.count_distinct("article").alias("articles"))
    templates = recurring.where(F.col("count") >= least_pages).join(sizes, "host").where(F.col("count") >= template_share * F.col("articles"))
    # A host has at most 1 / template_share times as many templates as a page has elements. They are
    # stored first, so that Spark broadcasts them if they are few, and doesn't shuffle the texts.
    templates = kept(templates.groupBy("host").agg(F.collect_list("element").alias("templates")), "templates")
    recurs = F.filter("elements", lambda e: F.coalesce(F.array_contains("templates", e["hash"]), F.lit(False)))
    parsed = parsed.join(templates, "host", "left").withColumn("gone", F.when(F.arrays_overlap("elements.hash", "templates"), recurs))
    own = F.filter("blocks", lambda _, i: ~F.exists("gone", lambda e: (e["first"] <= i) & (i < e["end"])))
    text = F.array_join(F.when(F.col("gone").isNull(), F.col("blocks")).otherwise(own), "\n")
    return parsed.withColumn("text", text).select(
        F.col("id").alias(id_column), F.col("url").alias(url_column), "text", F.length("text").cast("long").alias("n_chars"))
