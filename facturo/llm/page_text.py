"""Main text of web pages: site templates are found by counting and removed.

Every page is read as a tree of elements and each subtree is hashed. A subtree that
many different pages of one host have is part of the site's template and is deleted.
What changes too often to be counted, such as rotating adverts or the menus of a
small site, is recognised by its element's name, role or class.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from facturo.llm.tables import read_corpus, saved
from facturo.llm.words import text_slices

TEMPLATE_PAGES = 5

_TAG = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<end>/?)(?P<name>[a-zA-Z][^\s/>]*)(?P<attributes>(?:[^>=]++|=\s*+\"[^\"]*+\"|=\s*+'[^']*+'|=)*+)>"
    r"|<[!?/][^>]*>|</?[a-zA-Z][^>]*\Z",
    re.DOTALL,
)
_ATTRIBUTE = re.compile(r"\b(class|id|role)\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s>]+)", re.IGNORECASE)

# Elements without content, and elements whose content is no markup.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
RAW = frozenset("iframe noembed noframes noscript script style template textarea title".split())
# Elements that only change how their text looks; pages often leave them open.
LOOKS = frozenset(
    "a abbr b bdi bdo big cite code data del dfn em font i ins kbd mark q s samp small strike strong sub sup time tt u var".split()
)
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
PROSE = HEADINGS | frozenset(
    "p ul ol li dl dt dd blockquote pre table caption thead tbody tfoot tr td th figure figcaption span".split()
)
BLOCKS = (PROSE - {"span"}) | frozenset(
    "address article aside body center details dialog div fieldset footer form head header hgroup hr html legend main menu "
    "nav option search section select summary".split()
)
# An element of the key's kind ends an open one of these, unless one of the others lies between.
ENDED_BY = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "tr": ({"tr"}, {"table"}),
    "td": ({"td", "th"}, {"table"}),
    "th": ({"td", "th"}, {"table"}),
    "option": ({"option"}, {"select"}),
}

# What is never main text, and what is not unless it holds the article.
NEVER_MAIN = frozenset("aside button dialog footer menu nav search select".split())
SELDOM_MAIN = frozenset("form".split())
ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog form menu menubar navigation search toolbar".split()
)
NAMED_APART = re.compile(
    r"(?<![a-z])(ads?|advert\w*|adsense|banner|breadcrumbs?|comments?|consent|cookies?|disqus|footer|gdpr|login|masthead"
    r"|menu|modal|nav|navbar|navigation|newsletter|notice|pager|pagination|popup|promo|recommended|related|replies|share"
    r"|sharing|sidebar|social|sponsor\w*|subscribe|toolbar|widget)(?![a-z])",
    re.IGNORECASE,
)


class Element:
    """An element of a page: its kind, its parent and the hash of its subtree."""

    __slots__ = ("apart", "digest", "filled", "holds_article", "in_article", "never", "parent", "tag")

    def __init__(self, tag: str, parent: Element | None, attributes: str):
        self.tag, self.parent = tag, parent
        self.digest = xxhash.xxh64(tag)
        self.filled = self.holds_article = False
        self.never, self.apart = tag in NEVER_MAIN, tag in SELDOM_MAIN
        article = tag == "article"
        for name, value in _ATTRIBUTE.findall(attributes) if attributes else ():
            value = value.strip("\"'").lower()
            if name.lower() == "role":
                article |= value == "article"
                self.apart |= value in ROLES
            else:
                self.apart |= bool(NAMED_APART.search(value))
        self.in_article = article or (parent is not None and parent.in_article)
        if article and not self.apart:
            while parent is not None and not parent.holds_article:
                parent.holds_article = True
                parent = parent.parent

    def counted(self) -> bool:
        """Whether the subtree may be a template: it has text, and is neither around the article nor its prose."""
        return self.filled and not self.holds_article and not (self.in_article and self.tag in PROSE | {"article"})


class Page:
    """The elements of a page in order, and its pieces of text with their block and element."""

    def __init__(self, source: str):
        self.elements = [Element("html", None, "")]
        self.pieces: list[tuple[int, Element, str]] = []
        self._open = [self.elements[0]]
        self._block = 0
        at = 0
        while found := _TAG.search(source, at):
            self._add_text(source[at : found.start()])
            at = found.end()
            if name := found["name"]:
                name = name.lower()
                if found["end"]:
                    self._end(name)
                elif name in RAW:
                    closed = re.compile(rf"</{re.escape(name)}[\s/>]", re.IGNORECASE).search(source, at)
                    at = closed.start() if closed else len(source)
                elif name not in LOOKS:
                    self._start(name, found["attributes"])
        self._add_text(source[at:])
        self._close(0)

    def _add_text(self, text: str) -> None:
        if text:
            self.pieces.append((self._block, self._open[-1], text))
            if text := text.strip():
                self._open[-1].filled = True
                self._open[-1].digest.update(text)

    def _start(self, name: str, attributes: str) -> None:
        if name == "br":
            self.pieces.append((self._block, self._open[-1], "\n"))
        if name in BLOCKS:
            self._block += 1
            self._end_implied({"p"}, BLOCKS)
            if name in ENDED_BY:
                self._end_implied(*ENDED_BY[name])
        if name not in VOID:
            self._open.append(Element(name, self._open[-1], attributes))
            self.elements.append(self._open[-1])

    def _end_implied(self, ended: set[str], within: set[str] | frozenset[str]) -> None:
        for depth in range(len(self._open) - 1, 0, -1):
            if self._open[depth].tag in ended:
                return self._close(depth)
            if self._open[depth].tag in within:
                return None
        return None

    def _end(self, name: str) -> None:
        if name in BLOCKS:
            self._block += 1
        for depth in range(len(self._open) - 1, 0, -1):
            if self._open[depth].tag == name:
                return self._close(depth)
            if name not in BLOCKS and self._open[depth].tag in BLOCKS:
                return None
        return None

    def _close(self, depth: int) -> None:
        while len(self._open) > max(depth, 1):
            child, parent = self._open.pop(), self._open[-1]
            parent.filled |= child.filled
            parent.digest.update(child.digest.digest())

    def _kept(self, templates: set[int]) -> dict[Element, bool]:
        """Tell for every element whether its own text is main text."""
        articles = any(e.tag == "article" and not e.apart for e in self.elements)
        below: dict[Element, bool] = {}
        headings: dict[Element, bool] = {}  # whether only headings count below an element
        for e in self.elements:
            around = e.parent
            apart = e.never or (e.apart and not e.holds_article) or (e.tag == "header" and not (e.in_article or e.holds_article))
            below[e] = (around is None or below[around]) and not apart
            if templates and below[e] and e.counted() and signed(e.digest) in templates:
                below[e] = False
            headings[e] = e.tag not in HEADINGS and (e.tag == "header" or (around is not None and headings[around]))
        return {e: below[e] and not headings[e] and (e.in_article or not articles) for e in self.elements}

    def subtrees(self) -> list[int]:
        """Hashes of the subtrees that markup leaves in the main text, but that may belong to a template."""
        kept = self._kept(set())
        return list({signed(e.digest) for e in self.elements if kept[e] and e.counted()})

    def text(self, templates: set[int]) -> str:
        """The main text without the subtrees in ``templates``, its blocks joined by one space."""
        kept = self._kept(templates)
        blocks: dict[int, list[str]] = {}
        for block, e, piece in self.pieces:
            if kept[e]:
                blocks.setdefault(block, []).append(html.unescape(piece))
        words = (" ".join("".join(pieces).split()) for pieces in blocks.values())
        return " ".join(filter(None, words))


def signed(digest: xxhash.xxh64) -> int:
    """A subtree's hash as a signed 64-bit number."""
    value = digest.intdigest()
    return value - (1 << 64) if value >> 63 else value


def template_subtrees(read: DataFrame, least_pages: int = TEMPLATE_PAGES) -> DataFrame:
    """Subtrees to delete from each page: ``page_key`` and ``templates``, an array of hashes.

    ``read`` has ``page_key``, ``host``, ``content`` and ``subtrees``. Pages with the
    same content count once, so a copied article is no template, however often it
    is repeated.
    """
    each = read.select("page_key", "host", "content", F.explode("subtrees").alias("subtree"))
    on_pages = each.select("host", "subtree", "content").distinct().groupBy("host", "subtree").agg(F.count(F.lit(1)).alias("n"))
    repeated = each.join(on_pages.where(F.col("n") >= least_pages), ["host", "subtree"])
    return repeated.groupBy("page_key").agg(F.collect_set("subtree").alias("templates"))


def page_texts(pages: DataFrame, least_pages: int = TEMPLATE_PAGES) -> DataFrame:
    """Extract the main text of every page.

    Pages that markup alone settles are done in one pass; only the others are sent
    through a shuffle, to be matched with the templates of their host.

    Deleted are subtrees that at least ``least_pages`` different pages of a host have,
    and menus, headers, footers, sidebars, notices, adverts, forms, scripts, styles and
    reader comments as far as their markup tells. If a page has an ``article`` element,
    only its text counts, and paragraphs, lists and tables in it are never a template:
    many articles may quote one passage. Of an article's own header, headings stay.

    Character references are decoded, white space inside a block becomes one space and
    blocks are joined by one space. Returns ``page_id``, ``url``, ``text`` ('' if there is
    none, as for null or empty html) and ``n_chars``, one row for each input row, repeated
    ones included. Pages without a URL count as one host; other columns play no part.
    """

    host = F.lower(F.regexp_extract(F.coalesce(F.col("url").cast("string"), F.lit("")), r"^[^:/?#]*:?//([^/?#]*)", 1))
    source = F.col("html").cast("string")
    keyed = pages.select(
        F.struct("page_id", "url").alias("page"), F.xxhash64(host, source).alias("page_key"), host.alias("host"), source.alias("html")
    )
    kind = keyed.schema["page"].dataType.simpleString()

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "html"):
                found = [Page(source or "") for source in part.column("html").to_pylist()]
                texts, subtrees = [page.text(set()) for page in found], [page.subtrees() for page in found]
                contents = [xxhash.xxh64_intdigest(text) >> 1 for text in texts]
                columns = [pa.array(texts, pa.string()), pa.array(contents, pa.int64()), pa.array(subtrees, pa.list_(pa.int64()))]
                yield pa.RecordBatch.from_arrays([*part.columns, *columns], names=[*part.schema.names, "text", "content", "subtrees"])

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "html"):
                sources, templates = part.column("html").to_pylist(), part.column("templates").to_pylist()
                texts = [Page(s).text(set(t)) for s, t in zip(sources, templates, strict=True)]
                yield pa.RecordBatch.from_arrays([part.column("page"), pa.array(texts, pa.string())], names=["page", "text"])

    done = keyed.mapInArrow(
        read, f"page {kind}, page_key bigint, host string, html string, text string, content bigint, subtrees array<bigint>"
    )
    unsure = saved(done.where(F.size("subtrees") > 0).drop("text"), "unsure-pages")
    matched = unsure.select("page", "page_key", "html").join(template_subtrees(unsure, least_pages), "page_key", "left")
    cleaned = matched.select("page", "html", F.coalesce("templates", F.array().cast("array<bigint>")).alias("templates"))
    texts = done.where(F.size("subtrees") == 0).select("page", "text").unionByName(
        cleaned.mapInArrow(clean, f"page {kind}, text string")
    )
    return texts.select("page.*", "text", F.length("text").cast("long").alias("n_chars"))


def page_texts_of_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main text of the pages of ``folder``."""
    return page_texts(read_corpus(spark, folder, "pages"))
