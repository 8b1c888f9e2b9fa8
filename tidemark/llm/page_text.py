"""Main text of web pages.

Markup settles most of a page: text in an ``article`` or ``main`` element stays,
text in menus, footers, forms and elements that are named as adverts, notices or
comments goes. A form or a named element around most of the page is a wrapper
and doesn't count, unless it is named as an advert or as comments. Text that stands
elsewhere is open: runs of ``RUN_WORDS`` words or more that half of a host's pages
repeat are boilerplate if they fill a block or are long, and are removed. Phrases,
quotes and passages that fewer pages share are kept.

Repeated text inside an article is never removed, since pages quote and copy one
another. No suffix array is built: the runs start with ``RUN_WORDS`` equal words, so
grouping these by a hash finds all repeats without one task having to hold a host.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.words import find_words, text_groups, window_hashes

RUN_WORDS = 6
#: Words of a repeated run that is removed from the middle of a block.
LONG_RUN_WORDS = 20
#: Share of a host's pages, and their least number, that repeat its boilerplate.
PAGE_SHARE = 0.5
LEAST_PAGES = 3

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that don't end the line of text they stand in.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike "
    "strong sub sup time tt u var wbr".split()
)
HIDDEN = frozenset("button canvas datalist dialog head iframe noscript object script select style svg template textarea title video audio".split())
FRAME = frozenset("aside footer menu nav".split())
MAIN = frozenset(("article", "main"))
FRAME_ROLES = frozenset("alert banner complementary contentinfo dialog form menu menubar navigation search".split())
#: Words in a class or id that name something other than the page's own text.
FRAME_NAMES = frozenset(
    "ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments consent cookie cookies disqus footer "
    "login masthead menu modal nav navbar navigation newsletter notice notices pager pagination popup promo promoted related "
    "replies reply share sharing sidebar signup social sponsor sponsored subscribe toolbar widget".split()
)
#: Those that also hold inside a wrapper, as readers' comments can be most of a page.
COMMENT_NAMES = frozenset("comment comments disqus replies reply".split())
#: Adverts aren't wrappers either, however long they are.
ADVERT_NAMES = frozenset("ad ads advert adverts advertisement promo promoted sponsor sponsored".split())
#: Words that leave such a name its meaning, as in ad-slot. Others change it, as in share-price.
PLACE_NAMES = frozenset(
    "area bar block body bottom box card center column container content global group holder inner item items layout left link links "
    "list main module outer page panel placeholder post posts rail region right row section site slot top unit user wrap wrapper".split()
)
#: Words that make a name tell of the layout around it, such as has-sidebar.
LAYOUT_NAMES = frozenset("has no with without".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_name_parts = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_paragraph_ends = frozenset("address article aside blockquote div dl fieldset footer form h1 h2 h3 h4 h5 h6 header hr main nav ol p pre section table ul".split())


class PageReader(HTMLParser):
    """Collects a page's blocks of text as (text, whether markup leaves it open)."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.blocks: list[tuple[str, bool]] = []
        self._text: list[str] = []
        #: Blocks as (text, whether it is main text, frames around it).
        self._read: list[tuple[str, bool, tuple[int, ...]]] = []
        self._frames = 0
        self._paragraphs = 0  # open ones
        #: Open elements as (tag, whether text is dropped, whether it is main text,
        #: numbers of the forms and named elements around it, which may be wrappers).
        self._inside: list[tuple[str, bool, bool, tuple[int, ...]]] = [("", False, False, ())]

    def _end_block(self) -> None:
        if self._text:
            text = " ".join("".join(self._text).split())
            self._text.clear()
            if text:
                self._read.append((text, *self._inside[-1][2:]))

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "br":
            self._text.append(" ")
        if tag not in INLINE:
            self._end_block()
        if tag in VOID:
            return
        if tag in _paragraph_ends and self._paragraphs:
            self._close("p")
        _, dropped, main, frames = self._inside[-1]
        names = _frame_names(tag, attrs, main) if attrs else frozenset()
        dropped = dropped or tag in HIDDEN or tag in FRAME or tag == "header" and not main or bool(attrs) and _is_hidden(attrs)
        dropped = dropped or not names.isdisjoint(COMMENT_NAMES | ADVERT_NAMES)
        if not dropped and (tag == "form" or names):
            self._frames += 1
            frames = (*frames, self._frames)
        if (dropped, frames) != (self._inside[-1][1], self._inside[-1][3]):
            self._end_block()
        self._inside.append((tag, dropped, main or tag in MAIN, frames))
        self._paragraphs += tag == "p"

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)  # browsers ignore the slash

    def _close(self, tag: str) -> None:
        """Leave the innermost element of that name with all that is open in it."""
        for place in range(len(self._inside) - 1, 0, -1):
            if self._inside[place][0] == tag:
                inner, outer = self._inside[-1], self._inside[place - 1]
                if (inner[1], inner[3]) != (outer[1], outer[3]):
                    self._end_block()
                self._paragraphs -= sum(one[0] == "p" for one in self._inside[place:])
                del self._inside[place:]
                return

    def handle_endtag(self, tag: str) -> None:
        if tag not in INLINE:
            self._end_block()
        self._close(tag)

    def handle_data(self, data: str) -> None:
        if not self._inside[-1][1]:
            self._text.append(data)

    def close(self) -> None:
        super().close()
        self._end_block()
        wrappers = self._wrappers()
        self.blocks = [(text, not main) for text, main, frames in self._read if wrappers.issuperset(frames)]

    def _wrappers(self) -> set[int]:
        """Frames with more than half of the page's text, if no main text is outside of frames."""
        if any(main and not frames for _, main, frames in self._read):
            return set()
        sizes: Counter[int] = Counter()
        for text, _, frames in self._read:
            sizes.update(dict.fromkeys(frames, len(text)))
        total = sum(len(text) for text, _, _ in self._read)
        return {frame for frame, size in sizes.items() if 2 * size > total}


def _is_hidden(attrs: list[tuple[str, str | None]]) -> bool:
    """Whether an element's attributes hide it or give it a role beside the text."""
    given = dict(attrs)
    if "hidden" in given or given.get("aria-hidden") == "true" or (given.get("role") or "").lower() in FRAME_ROLES:
        return True
    return bool(re.search(r"display\s*:\s*none|visibility\s*:\s*hidden", given.get("style") or ""))


def _frame_names(tag: str, attrs: list[tuple[str, str | None]], main: bool) -> frozenset[str]:
    """Words in an element's class or id that name it as no part of the text.

    The id of a heading, or of a section in main text, repeats its title, unless
    it names readers' comments. A name of several words counts if two of them say so, or
    one does and the rest only tell its place.
    """
    if tag in MAIN or tag in ("body", "html"):
        return frozenset()
    given = dict(attrs)
    names, ids = (given.get("class") or "").split(), (given.get("id") or "").split()
    if tag in HEADINGS or main and (tag == "section" or "section" in names):
        ids = [name for name in ids if name.lower() in COMMENT_NAMES and tag not in HEADINGS]
    parts = [{part.lower() for part in _name_parts.findall(name)} for name in names + ids]
    telling = (
        found & FRAME_NAMES
        for found in parts
        if LAYOUT_NAMES.isdisjoint(found) and (len(found & FRAME_NAMES) > 1 or found <= FRAME_NAMES | PLACE_NAMES)
    )
    return frozenset().union(*telling)


def page_blocks(html: str) -> list[tuple[str, bool]]:
    reader = PageReader()
    reader.feed(html)
    reader.close()
    return reader.blocks


def _read_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        pages = [page_blocks(html or "") for html in batch.column("html").to_pylist()]
        texts = pa.array([[text for text, _ in page] for page in pages], pa.list_(pa.string()))
        is_open = pa.array([[still for _, still in page] for page in pages], pa.list_(pa.bool_()))
        kept = [batch.column(name) for name in ("page_id", "url")]
        yield pa.RecordBatch.from_arrays([*kept, texts, is_open], names=["page_id", "url", "blocks", "is_open"])


def _suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every suffix of a block's words, as a hash of its first ``RUN_WORDS``."""
    for batch in batches:
        for group in text_groups(batch.column("text")):
            words = find_words(group, fold_case=False)
            hashes = window_hashes(words.hash, RUN_WORDS)
            inside = np.flatnonzero(words.text[: len(hashes)] == words.text[RUN_WORDS - 1 :][: len(hashes)])
            rows = pa.array(group.first + words.text[inside])
            starts = np.searchsorted(words.text, np.arange(len(group)))
            columns = [batch.column(name).take(rows) for name in ("host", "page_key", "block")]
            columns += [pa.array((inside - starts[words.text[inside]]).astype(np.int32)), pa.array(hashes[inside].view(np.int64))]
            yield pa.RecordBatch.from_arrays(columns, names=["host", "page_key", "block", "place", "suffix"])


def _without_repeats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Blocks without the words of repeated runs, which start at the given places."""
    for batch in batches:
        left = []
        for text, places in zip(batch.column("text").to_pylist(), batch.column("places").to_pylist()):
            words = re.findall(r"[^\x20\x09-\x0D]+", text)
            covered = {place + i for place in places or () for i in range(RUN_WORDS)}
            ends = [i for i in range(len(words) + 1) if i == len(words) or i not in covered]
            for before, end in zip([-1, *ends], ends):
                if end - before - 1 < min(LONG_RUN_WORDS, len(words)):
                    covered.difference_update(range(before + 1, end))
            left.append(" ".join(word for i, word in enumerate(words) if i not in covered) if covered else text)
        yield pa.RecordBatch.from_arrays([batch.column("page_key"), batch.column("block"), pa.array(left, pa.string())], names=["page_key", "block", "left"])


def main_text(pages: DataFrame, work_path: str) -> DataFrame:
    """Main text of each page, as page_id, url and text.

    Character references are decoded, white space inside a block becomes one
    space, and blocks are joined in page order by an empty line. Null, empty and
    textless pages have an empty text. Pages without a host count as one host;
    a host's pages with equal blocks count as one page, so copies don't make each
    other boilerplate. ``work_path`` is a folder that doesn't exist yet, where the
    blocks are kept between the steps.
    """
    spark = pages.sparkSession
    given = pages.select("page_id", "url", "html")
    kept = ", ".join(f"`{name}` {given.schema[name].dataType.simpleString()}" for name in ("page_id", "url"))
    given.mapInArrow(_read_pages, f"{kept}, blocks array<string>, is_open array<boolean>").write.parquet(work_path)
    read = spark.read.parquet(work_path)
    settled = read.where("not array_contains(is_open, true)").select("page_id", "url", F.array_join("blocks", "\n\n").alias("text"))

    host = F.coalesce(F.lower(F.regexp_extract("url", r"^(?:[a-zA-Z][a-zA-Z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]*)", 1)), F.lit(""))
    unsettled = read.where("array_contains(is_open, true)").withColumn("host", host)
    unsettled = unsettled.withColumn("page_key", F.xxhash64("host", "blocks", "is_open"))
    blocks = unsettled.select("host", "page_key", F.posexplode(F.arrays_zip("blocks", "is_open")).alias("block", "of"))
    still_open = blocks.where("of.is_open").select("host", "page_key", "block", F.col("of.blocks").alias("text")).distinct()
    suffixes = still_open.mapInArrow(_suffixes, "host string, page_key long, block int, place int, suffix long")
    sizes = still_open.select("host", "page_key").distinct().groupBy("host").agg(F.count("*").alias("pages"))
    holders = suffixes.select("host", "suffix", "page_key").distinct().groupBy("host", "suffix").agg(F.count("*").alias("holders"))
    common = holders.where(F.col("holders") >= LEAST_PAGES).join(sizes, "host")
    repeated = common.where(F.col("holders") >= PAGE_SHARE * F.col("pages")).select("host", "suffix")
    places = suffixes.join(repeated, ["host", "suffix"]).groupBy("page_key", "block").agg(F.collect_set("place").alias("places"))
    cleaned = still_open.join(places, ["page_key", "block"], "left").mapInArrow(_without_repeats, "page_key long, block int, left string")
    by_page = cleaned.groupBy("page_key").agg(F.map_from_entries(F.collect_list(F.struct("block", "left"))).alias("left"))
    text = F.transform("blocks", lambda block, i: F.coalesce(F.element_at("left", i), block))
    rest = unsettled.join(by_page, "page_key").select(
        "page_id", "url", F.array_join(F.filter(text, lambda block: block != ""), "\n\n").alias("text")
    )
    return settled.union(rest)


def page_texts(pages: DataFrame, work_path: str) -> DataFrame:
    """Main text of each page with its length in characters."""
    return main_text(pages, work_path).withColumn("n_chars", F.char_length("text").cast("long"))
