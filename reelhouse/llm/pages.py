"""Main text of web pages by template deduction over the pages of a site.

Pages of one host are instances of a template.  The tokens of a page are its
elements, each named by the tags and classes above it, and the texts in them.
Tokens that occur equally often on every page of a host share an occurrence
vector and form a class.  Those that every page has exactly once are the frame;
classes of notices, teasers or comments are nested in its slots.  Texts of a
class are fixed parts of the template and left out.  The article fills a slot;
the names of the elements around a text tell what else does not belong to it.

Occurrence vectors are compared by sums of hashes over the pages, so a host of
any size is one row for each token, pre-aggregated before it is shuffled.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html import unescape

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelhouse.tables import read_table

# Elements whose text is never shown, or is not part of an article.
HIDDEN = {"script", "style", "noscript", "template", "head", "title", "svg", "iframe", "object", "canvas", "math"}
ASIDE = {"nav", "header", "footer", "aside", "form", "menu", "dialog", "button", "select", "textarea", "input"}
EMPTY = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
INLINE = {"a", "abbr", "b", "bdi", "bdo", "big", "br", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img",
          "ins", "kbd", "label", "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time",
          "tt", "u", "var", "wbr"}
# Words in a class, id or role that name what surrounds an article.
SURROUNDINGS = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|banner|sponsor\w*|promo\w*|nav\w*|menu|breadcrumbs?|header|footer|sidebar|aside|"
    r"widget|cookies?|consent|notice|popup|modal|newsletter|subscri\w*|share|sharing|social|related|recommend\w*|"
    r"comments?|disqus|replies|respond|login|signup|search|complementary|contentinfo|navigation)(?:$|[\s_-])", re.I)

_HEADING = re.compile(r"/h[1-6][^/]*$")

# Pages of a host from which on its template is trusted.
LEAST_PAGES = 20


_MARKUP = re.compile(
    r"<!--.*?(?:-->|$)|<(script|style|textarea|title)\b[^>]*>.*?(?:</\1\s*>|$)|<[!?][^>]*>|"
    r"<(/?)([a-z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*+)>", re.I | re.S)
_NAME = re.compile(r"\b(class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
# An element of one of these kinds ends an open one of the same kind.
_SIBLINGS = {"li", "dt", "dd", "tr", "td", "th", "option"}


def page_blocks(html: str) -> list[tuple[str, bool, str, int]]:
    """(path, whether it surrounds the article, text, element) of each block of text of a page, in page order.

    Elements are numbered, and paragraphs count for the one around them.  A path names the elements that hold the block, with their classes.  Missing
    end tags are made up for as browsers do: a block element ends an open
    paragraph, and an end tag closes whatever is still open inside.
    """
    blocks, parts, at = [], [], 0
    open_: list[tuple[str, str, bool, int]] = [("", "", False, 0)]  # tag, path, whether it surrounds the article, element

    def end_block() -> None:
        text = " ".join(unescape("".join(parts)).split()) if parts else ""
        if text:
            blocks.append((open_[-1][1], open_[-1][2], text, open_[-1][3]))
        parts.clear()

    for mark in _MARKUP.finditer(html):
        if mark.start() > at:
            parts.append(html[at:mark.start()])
        at = mark.end()
        tag = (mark[3] or "").lower()
        if not tag:
            continue
        if tag in INLINE:
            if tag == "br":
                parts.append(" ")
            continue
        end_block()
        if mark[2]:
            for k in range(len(open_) - 1, 0, -1):
                if open_[k][0] == tag:
                    del open_[k:]
                    break
            continue
        if tag in EMPTY:
            continue
        if open_[-1][0] == "p" or open_[-1][0] == tag and tag in _SIBLINGS:
            open_.pop()
        _, path, apart, element = open_[-1]
        names = {m[1].lower(): m[2] or m[3] or m[4] or "" for m in _NAME.finditer(mark[4])} if mark[4] else {}
        if tag not in ("html", "body", "article", "main"):
            apart = (apart or tag in HIDDEN or tag in ASIDE and not (tag == "header" and "article" in path)
                     or any(map(SURROUNDINGS.search, names.values())))
        if tag != "p":
            path = f"{path}/{'.'.join([tag, *names.get('class', '').split()])}"
            element = at
        open_.append((tag, path, apart, element))
    parts.append(html[at:])
    end_block()
    return blocks


def _host(url):
    """The host that a page's template belongs to; pages without one form a site of their own."""
    return F.coalesce(F.lower(F.regexp_extract(url, r"^[a-zA-Z][a-zA-Z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]*)", 1)), F.lit(""))


def _tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each page that shows text: a hash of what it shows, and its tokens with their part in the occurrence vectors.

    Tokens are elements, and each text within its element.
    """
    digest = xxhash.xxh3_64_intdigest
    for batch in batches:
        rows = []
        for host, html in zip(batch.column("host").to_pylist(), batch.column("html").to_pylist(), strict=True):
            counts: dict[str, int] = {"": 1}
            blocks = page_blocks(html or "")
            for path, _, text, _ in blocks:
                counts[path] = counts.get(path, 0) + 1
                token = f"{path}\n{text}"
                counts[token] = counts.get(token, 0) + 1
            if blocks:
                page = digest("\n".join(f"{path}\n{text}" for path, _, text, _ in blocks).encode())
                # Tokens that occur n times on a page add the same number, so equal sums mean equal vectors.
                rows.append((host, page, np.array([digest(token.encode()) for token in counts], np.uint64).view(np.int64),
                             [digest(b"%d %d" % (page, n)) >> 2 for n in counts.values()],
                             ["\n" in token for token in counts], [n > 1 for n in counts.values()]))
        hosts, found, *lists = zip(*rows, strict=True) if rows else ((),) * 6
        yield pa.RecordBatch.from_arrays(
            [pa.array(hosts, pa.string()), pa.array(np.array(found, np.uint64).view(np.int64)),
             *(pa.array(x, pa.list_(kind)) for x, kind in zip(lists, (pa.int64(), pa.int64(), pa.bool_(), pa.bool_()), strict=True))],
            ["host", "page", "token", "vector", "is_text", "again"])


def templates(pages: DataFrame, least_pages: int = LEAST_PAGES) -> DataFrame:
    """The template of each host: ``host`` and its ``classes`` of tokens that occur equally often on every page.

    A class has its ``tokens`` (hashes, in the order of a page that has them)
    and says whether it is the ``frame``, which every page has exactly once, and
    whether some page ``repeats`` it.  Other classes need an element and a text
    that is always in it, on ``least_pages`` different pages; texts alone may be
    an article that is published in several versions.  Pages without text take
    no part, and copies of a page count as one.  Hosts with fewer than
    ``least_pages`` different pages have no template of their own.
    """
    # Copies of a page say nothing about what varies, so pages that show the same count once.
    distinct = (pages.select(_host(F.col("url")).alias("host"), "html")
                .mapInArrow(_tokens, "host string, page long, token array<long>, vector array<long>, is_text array<boolean>, "
                                     "again array<boolean>")
                .dropDuplicates(["host", "page"]))
    tokens = (distinct.select("host", "page", F.posexplode(F.arrays_zip("token", "vector", "is_text", "again")).alias("place", "one"))
              .groupBy("host", F.col("one.token").alias("token"))
              .agg(F.count("*").alias("pages"), F.sum(F.col("one.vector").cast("decimal(38,0)")).alias("vector"),
                   # Tokens of a class are on the same pages, so they all take their place from the same one.
                   F.min(F.struct("page", "place")).alias("first"), F.bool_or("one.is_text").alias("is_text"),
                   F.bool_or("one.again").alias("repeats"))
              .where(F.col("pages") >= least_pages))
    root = xxhash.xxh3_64_intdigest(b"")
    root = root - (1 << 64) if root >> 63 else root
    classes = (tokens.groupBy("host", "vector")
               .agg(F.sort_array(F.collect_list(F.struct("first.place", "token"))).alias("placed"),
                    F.bool_or(F.col("token") == root).alias("frame"), F.bool_or("repeats").alias("repeats"),
                    (F.bool_or("is_text") & ~F.bool_and("is_text")).alias("labelled"))
               .where("frame or labelled"))
    return classes.groupBy("host").agg(F.collect_list(F.struct(
        F.col("placed.token").alias("tokens"), "frame", "repeats")).alias("classes"))


class Template:
    """A host's classes of tokens, nested into each other on a page."""

    def __init__(self, classes: list[dict]):
        self.classes = classes
        self.place = {token % (1 << 64): (k, i) for k, one in enumerate(classes) for i, token in enumerate(one["tokens"])}

    def slots(self, blocks: list[tuple[str, bool, str, int]]) -> list[tuple[int, bool] | None]:
        """For each block the slot of the frame that it fills and whether it is part of a repeated record; None if fixed.

        A class other than the frame is used where its tokens stand in order,
        and where it lies within one slot of each class around it.
        """
        digest = xxhash.xxh3_64_intdigest
        found = [(self.place.get(digest(path.encode())), self.place.get(digest(f"{path}\n{text}".encode())))
                 for path, _, text, _ in blocks]
        seen: dict[int, list[int]] = {}
        for k, i in (token for pair in found for token in pair if token):
            seen.setdefault(k, []).append(i)
        ordered = {k for k, at in seen.items() if self.classes[k]["frame"]
                   or at == [*range(len(self.classes[k]["tokens"]))] * (len(at) // len(self.classes[k]["tokens"]))}
        ordered -= self._crossing(found, ordered)
        slot, inside, result = 0, [], []
        for element, text in found:
            held = False
            for token in (element, text):
                if not token or token[0] not in ordered:
                    continue
                k, i = token
                if self.classes[k]["frame"]:
                    slot += 1
                    continue
                held |= self.classes[k]["repeats"]
                if i == 0:
                    inside.append(k)
                if i == len(self.classes[k]["tokens"]) - 1:
                    inside.remove(k)
            fixed = text is not None and text[0] in ordered
            result.append(None if fixed else (slot, held or any(self.classes[k]["repeats"] for k in inside)))
        return result

    def _crossing(self, found: list[tuple], ordered: set[int]) -> set[int]:
        """Classes that begin in one slot of another class and end in a different one."""
        crossing, inside = set(), []
        for k, i in (token for pair in found for token in pair if token and token[0] in ordered):
            if self.classes[k]["frame"]:
                crossing.update(inside)
                inside.clear()
            elif i == 0:
                inside.append(k)
            elif k in inside:
                at = inside.index(k) + 1
                crossing.update(inside[at:])
                del inside[at:]
            if inside and inside[-1] == k and i == len(self.classes[k]["tokens"]) - 1:
                inside.pop()
        return crossing


def main_text(blocks: list[tuple[str, bool, str, int]], template: Template | None) -> str:
    """Join the blocks that fill the article's slots of a page.

    Fixed texts of the template and what is named as surroundings of an article
    are left out.  If the page names its article, the slots are those inside.
    Else the article fills the slot of the frame with the most text, apart from
    repeated records such as comments.  Other slots in the same element and
    headings right before it belong to it.
    """
    slots = template.slots(blocks) if template else [(0, False)] * len(blocks)
    left = [(path, text, element, *slot) for (path, apart, text, element), slot in zip(blocks, slots, strict=True)
            if slot and not apart]
    for name in ("/article", "/main"):
        inside = [text for path, text, *_ in left if name in path]
        if inside:
            return "\n".join(inside)
    left = [block for block in left if not block[4]]
    sizes: Counter[int] = Counter()
    for _, text, _, slot, _ in left:
        sizes[slot] += len(text)
    largest = max(sizes, key=sizes.__getitem__, default=0)
    elements = {element for _, _, element, slot, _ in left if slot == largest}
    article = {slot for _, _, element, slot, _ in left if element in elements}
    found: list[str] = []
    headings: list[str] = []
    for path, text, _, slot, _ in left:
        if slot in article:
            found += [*headings, text]
            headings = []
        else:
            headings = [*headings, text] if _HEADING.search(path) else []
    return "\n".join(found)


def extract_text(pages: DataFrame, least_pages: int = LEAST_PAGES) -> DataFrame:
    """Add the main text of each page as ``text``.

    White space inside a block becomes one space, and blocks are joined by line
    breaks in page order.  Null, empty and textless pages give an empty text.
    Pages without a ``url`` are treated as one site.  Repeated rows stay, and
    so do other columns; a column named ``text`` is replaced.
    """
    columns = [c for c in pages.columns if c not in ("text", "classes")]
    names = [c for c in columns if c != "html"]

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            known: dict[str | None, Template | None] = {None: None}
            found, classes = [], batch.column("classes")
            for k, (html, host) in enumerate(zip(batch.column("html").to_pylist(), batch.column("_host").to_pylist(), strict=True)):
                if host not in known:
                    known[host] = Template(classes[k].as_py())
                found.append(main_text(page_blocks(html or ""), known[host]))
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in names), pa.array(found, pa.string())],
                                             [*names, "text"])

    known = templates(pages, least_pages).withColumnRenamed("host", "_host")
    joined = pages.select(columns).join(known, _host(F.col("url")) == F.col("_host"), "left")
    return joined.mapInArrow(extract, T.StructType([*pages.select(names).schema, T.StructField("text", T.StringType())]))


def article_texts(spark: SparkSession, root: str) -> DataFrame:
    """The article of each page, without the menus, notices and adverts around it."""
    found = extract_text(read_table(spark, root, "pages"))
    return found.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
