"""Extracting the main text of web pages by deducing each host's page template.

Pages of one host are filled-in copies of a template. A token is a piece of markup or a block of
text, told apart by the elements around it. Its occurrence vector says how often it stands in each
page of the host. Tokens with equal vectors form an equivalence class, and a class that is large
enough and stands on most pages belongs to the template. Vectors are compared by sums of random
numbers, one per page, so Spark adds them up in any order and no task sees a whole host.

Template text is left out, and so are elements that hold menus, adverts, forms and the like. What
remains are the template's slots. Where a page marks its article, only slots inside it count, and
all their text does: articles that many pages repeat are no template.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, functions as F

from tweetlens.llm.tables import limit_batches, staged
from tweetlens.session import read_table

LEAST_PAGES = 4
LEAST_SHARE = 0.5
LEAST_TOKENS = 3
_TOKENS_AT_A_TIME = 200_000

_MARKUP = re.compile(r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']|"[^"]*"|'[^']*')*+)>|<(?:[!?/]|[a-zA-Z])[^>]*(?:>|\Z)""", re.S)
_NAMES = re.compile(r"""(?:^|\s)(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.I)
_WORD = re.compile(r"[a-z]+|[A-Z][a-z]*")
_INLINE = frozenset("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span "
                    "strike strong sub sup time tt u var wbr".split())
_EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_RAW = {tag: re.compile(f"</{tag}", re.I) for tag in ("script", "style", "title", "textarea", "noscript", "iframe", "template", "xmp")}
_ASIDE = frozenset("head nav aside footer form menu dialog button select object svg math audio video canvas".split())
_ARTICLE = frozenset(("article", "main"))
# Words in class, id and role attributes of elements that are no part of an article.
_ASIDE_NAMES = frozenset(
    "ad ads advert adverts advertisement advertising alert banner breadcrumb breadcrumbs comment comments complementary consent "
    "contentinfo cookie cookies copyright disqus footer gdpr login masthead menu modal nav navbar navigation newsletter notice "
    "notices overlay pager pagination popup promo promotion recommended related replies respond search share sharing sidebar "
    "signup social sponsor sponsored subscribe subscription toolbar topbar widget widgets".split())


@lru_cache(maxsize=1 << 14)
def _kind(tag: str, attributes: str) -> tuple[str, bool, bool]:
    """An element's name with its class and id, whether it is put aside, and whether it marks an article."""
    names = " ".join(m.strip("\"'") for m in _NAMES.findall(attributes))
    words = {w.lower() for w in _WORD.findall(names) + _WORD.findall(names.lower())}
    whole = tag in ("html", "body")
    return f"{tag} {names}", tag in _ASIDE or bool(words & _ASIDE_NAMES) and not whole, tag in _ARTICLE or "role" in attributes and bool(words & _ARTICLE)


class Page:
    """The markup paths of a page, and its blocks of text outside of elements put aside.

    A block is (path, text, whether it lies in an article, whether all of it is links).
    """

    def __init__(self, source: str):
        self.paths: list[int] = []
        self.blocks: list[tuple[int, str, bool, bool]] = []
        self.text: list[str] = []
        self.plain = False
        # Open elements: tag, path, put aside, in an article.
        self.open = [("", 0, False, False)]
        self.links = 0
        at = 0
        while found := _MARKUP.search(source, at):
            self._add(source[at:found.start()])
            at = found.end()
            if found[2]:
                tag = found[2].lower()
                if found[1]:
                    self._end(tag)
                else:
                    self._start(tag, found[3])
                    if tag in _RAW:
                        close = _RAW[tag].search(source, at)
                        at = close.start() if close else len(source)
        self._add(source[at:])
        self._finish_block()

    def _add(self, text: str) -> None:
        if text and not self.open[-1][2]:
            self.text.append(text)
            self.plain |= not self.links and not text.isspace()

    def _finish_block(self) -> None:
        if self.text:
            text = " ".join(html.unescape("".join(self.text)).split())
            if text:
                _, path, _, in_article = self.open[-1]
                self.blocks.append((path, text, in_article, not self.plain))
            self.text, self.plain = [], False

    def _close(self, tag: str, inside: frozenset) -> None:
        """Close the innermost ``tag`` unless an element in ``inside`` lies between."""
        for k in range(len(self.open) - 1, 0, -1):
            name = self.open[k][0]
            if name == tag:
                self.links -= sum(e[0] == "a" for e in self.open[k:])
                del self.open[k:]
                return
            if name in inside:
                return

    def _start(self, tag: str, attributes: str) -> None:
        if tag in _INLINE:
            if tag == "br":
                self._add(" ")
        else:
            self._finish_block()
            self._close("p", _HOLDERS)
            if tag == "li":
                self._close("li", _LISTS)
        if tag in _EMPTY:
            return
        _, path, aside, in_article = self.open[-1]
        name, starts_aside, starts_article = _kind(tag, "" if tag == "a" else attributes)
        # The header of a page is put aside, that of an article holds its heading.
        starts_aside = starts_aside or tag == "header" and not in_article or tag in _RAW
        path = xxhash.xxh3_64_intdigest(name, path)
        if not aside and tag not in _INLINE:
            self.paths.append(path)
        if starts_aside and tag in _INLINE:
            self._finish_block()
        self.open.append((tag, path, aside or starts_aside, in_article or starts_article))
        self.links += tag == "a"

    def _end(self, tag: str) -> None:
        if tag not in _INLINE:
            self._finish_block()
        self._close(tag, frozenset() if tag not in _INLINE else _HOLDERS)


_LISTS = frozenset(("ul", "ol", "menu"))
_HOLDERS = frozenset("article aside blockquote body div footer form header li main nav section table td th".split())


def _token(path: int, text: str) -> int:
    return xxhash.xxh3_64_intdigest(text, path)


def _count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per host and token: its part of the occurrence vector, and which articles it stands with."""

    def rows(found: dict) -> pa.RecordBatch:
        hosts, tokens = zip(*found)
        return pa.RecordBatch.from_arrays(
            [pa.array(hosts, pa.string()), pa.array([t - (1 << 63) for t in tokens], pa.int64()),
             *(pa.array(c, pa.int64()) for c in zip(*found.values()))],
            names=["host", "token", "vector_1", "vector_2", "pages", "articles", "place", "is_text"])

    found = {}
    for batch in batches:
        for host, source in zip(batch.column("host").to_pylist(), batch.column("html")):
            source = source.as_py()
            page, number = Page(source), xxhash.xxh3_64_intdigest(source)
            longest = max((b[1] for b in page.blocks), key=len, default="")
            article = 1 << xxhash.xxh3_64_intdigest(longest) % 63
            tokens = [(0, 0)] + [(p, 0) for p in page.paths] + [(_token(p, t), 1) for p, t, inside, _ in page.blocks if not inside]
            places = {t: n for n, t in enumerate(tokens)}
            for (token, is_text), count in Counter(tokens).items():
                known = found.get((host, token), (0, 0, 0, 0, 0, 0))
                found[host, token] = (known[0] + count * (number & 0xFFFFFFF), known[1] + count * (number >> 36), known[2] + 1,
                                      known[3] | article, known[4] + places[token, is_text], is_text)
            if len(found) >= _TOKENS_AT_A_TIME:
                yield rows(found)
                found = {}
    if found:
        yield rows(found)


def host_templates(pages: DataFrame, least_pages: int = LEAST_PAGES, least_share: float = LEAST_SHARE,
                   least_tokens: int = LEAST_TOKENS) -> DataFrame:
    """The template text of every host: host and ``template``, an array of (token, class, place).

    ``pages`` has host and html. A class counts when it has ``least_tokens`` tokens, stands on
    ``least_pages`` pages and ``least_share`` of the host's pages, and with so many different
    articles, so that copies of one page make no template.
    """
    tokens = staged(pages.mapInArrow(
        _count_tokens, "host string, token bigint, vector_1 bigint, vector_2 bigint, pages bigint, articles bigint, place bigint, is_text bigint")
        .groupBy("host", "token").agg(
            F.sum("vector_1").alias("vector_1"), F.sum("vector_2").alias("vector_2"), F.sum("pages").alias("pages"),
            F.bit_count(F.bit_or("articles")).alias("articles"), F.sum("place").alias("place"), F.max("is_text").alias("is_text")), "tokens")
    # Token 0 stands once on every page.
    hosts = tokens.where(F.col("token") == F.lit(-(1 << 63))).select(
        "host", F.greatest(F.col("pages") * least_share, F.lit(least_pages)).alias("least_pages"),
        F.greatest(F.col("articles") * least_share, F.lit(least_pages)).alias("least_articles"))
    frequent = tokens.join(hosts, "host").where("pages >= least_pages and articles >= least_articles")
    classes = frequent.groupBy("host", "vector_1", "vector_2").agg(
        F.count("*").alias("size"),
        F.collect_list(F.when(F.col("is_text") == 1, F.struct("token", (F.col("place") / F.col("pages")).alias("place")))).alias("texts"))
    return classes.where((F.col("size") >= least_tokens) & (F.size("texts") > 0)).select(
        "host", F.col("vector_1").bitwiseXOR(F.col("vector_2")).alias("class"), F.explode("texts").alias("text")).groupBy("host").agg(
        F.collect_list(F.struct("text.token", "class", "text.place")).alias("template"))


def main_blocks(page: Page, template: dict[int, tuple[int, float]]) -> list[str]:
    """The text of a page's slots. ``template`` gives the class and place of template text.

    Classes whose text comes in another order than usual are not valid on this page.
    """
    if any(in_article for _, _, in_article, _ in page.blocks):
        return [text for _, text, in_article, _ in page.blocks if in_article]
    last, broken = {}, set()
    known = [template.get(_token(path, text)) for path, text, _, _ in page.blocks] if template else [None] * len(page.blocks)
    for number, place in filter(None, known):
        if place < last.get(number, place):
            broken.add(number)
        last[number] = place
    return [text for (_, text, _, linked), found in zip(page.blocks, known) if not linked and (found is None or found[0] in broken)]


def _extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    templates = {}
    for batch in batches:
        texts = []
        for host, source, packed in zip(batch.column("host").to_pylist(), batch.column("html"), batch.column("template")):
            if host not in templates:
                templates = {host: {t["token"] + (1 << 63): (t["class"], t["place"]) for t in packed.as_py() or ()}}
            texts.append("\n".join(main_blocks(Page(source.as_py()), templates[host])))
        yield pa.RecordBatch.from_arrays([batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string())],
                                         names=["page_id", "url", "text"])


def extract_main_text(pages: DataFrame) -> DataFrame:
    """The article of every page: page_id, url and ``text``, its blocks joined by line ends.

    Reads ``page_id``, ``url`` and ``html``; other columns may have any name. Character
    references are decoded, and white space inside a block becomes one space. Menus, headers,
    footers, sidebars, notices, adverts, forms, scripts and readers' comments are left out.

    Null and empty pages, and those without an article, have an empty text. Pages without a
    url share one host. Repeated rows are extracted one by one. An empty table gives an empty
    one.
    """
    limit_batches(pages.sparkSession)
    read = pages.select(
        pages["page_id"], pages["url"], F.coalesce(pages["html"], F.lit("")).alias("html"),
        F.lower(F.coalesce(F.regexp_extract(pages["url"], r"^\s*[A-Za-z][^:/?#]*://([^/?#\s]*)", 1), F.lit(""))).alias("host"))
    templates = staged(host_templates(read.select("host", "html")), "templates")
    # Templates are few and short; should they not be, Spark joins by host and splits large ones.
    kinds = {f.name: f.dataType.simpleString() for f in read.schema}
    return read.join(templates, "host", "left").select("page_id", "url", "html", "host", "template").mapInArrow(
        _extract, f"page_id {kinds['page_id']}, url string, text string")


def main_text_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of all ``pages``."""
    return extract_main_text(read_table(spark, data_dir, "pages")).withColumn("n_chars", F.length("text").cast("bigint"))
