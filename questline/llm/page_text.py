"""Main text of web pages, with a suffix array per host for repeated boilerplate.

First each page is cut into blocks of text, without its markup. The words of
all blocks outside ``article`` and ``main`` are joined into one stream per host,
and a suffix array finds stretches that recur on several pages: those are
boilerplate and go. Of what is left, blocks that are page furniture by tag or
class (menus, footers, adverts, forms, comments and so on) go too.

Only the hashes of words are brought together by host. Those of a large host are
dealt into groups of bounded size, each with a suffix array of its own, and the
pages of a stretch are added up over all groups, so the size of a host does not
change what counts as boilerplate.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from questline.llm.stored import stored
from questline.llm.url_rules import host_of
from questline.sources.tables import read_table

REPEAT_WORDS = 8  # a power of two: prefixes are ranked by doubling
REPEAT_PAGES = 3
GROUP_WORDS = 1 << 20

UNSEEN = "script style noscript template svg math iframe object canvas audio video head title".split()
FURNITURE = set("nav footer aside form menu dialog button select textarea fieldset".split())
MAIN = {"article", "main"}
BESIDE, INSIDE, FURNISHING = 0, 1, 2  # kinds of blocks: beside the main element, in it, page furniture
VOID = set("area base br col embed hr img input link meta source track wbr".split())
BLOCKS = set(
    "address article aside blockquote body caption dd details div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 "
    "header hr html li main nav ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
NAMELESS = {"html", "h1", "h2", "h3", "h4", "h5", "h6"}  # a name does not make these furniture
FURNITURE_NAMES = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|sponsor\w*|promo\w*|banner|cookies?|consent|notice|popup|modal|sidebar|menu|navbar|navigation|nav|breadcrumbs?"
    r"|footer|masthead|comments?|disqus|replies|share|sharing|social|related|recommended|newsletter|subscribe|login|signup|pagination|skip-link)(?:$|[\s_-])",
    re.I,
)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
PARTS = re.compile(
    r"<!--.*?(?:-->|\Z)"
    rf"|<(?P<unseen>{'|'.join(UNSEEN)})\b[^>]*>.*?(?:</(?P=unseen)\s*>|\Z)"
    r"|<(?P<end>/?)(?P<tag>[a-z][\w:-]*)(?P<names>(?:\"[^\"]*\"|'[^']*'|[^>\"'])*+)>"
    r"|</?[a-z!?][^>]*(?:>|\Z)"
    r"|(?P<text>[^<]+|<)",
    re.I | re.S,
)


@dataclass
class Element:
    tag: str
    furniture: bool
    main: bool
    holds_main: bool = False


def page_blocks(page: str) -> list[tuple[str, int]]:
    """The blocks of a page in order, each with its kind.

    If furniture hides all main elements, the elements around these, and they
    themselves, are taken for no furniture: a name on ``body`` or a form around
    the page does not hide its article.
    """
    blocks: list[tuple[str, list[Element]]] = []
    words: list[str] = []
    open_: list[Element] = []

    def close() -> None:
        text = " ".join(html.unescape("".join(words)).split())
        if text:
            blocks.append((text, open_[:]))
        words.clear()

    for part in PARTS.finditer(page):
        text = part["text"]
        if text is not None:
            words.append(text)
            continue
        tag = (part["tag"] or "").lower()
        if not tag:
            continue
        if tag in BLOCKS:
            close()
            if open_ and open_[-1].tag == "p" and not part["end"]:  # a block ends a paragraph that was left open
                open_.pop()
        elif tag == "br":
            words.append(" ")
        if tag in VOID:
            continue
        if part["end"]:
            at = next((i for i in range(len(open_) - 1, -1, -1) if open_[i].tag == tag), None)
            if at is not None:
                if tag not in BLOCKS and any(e.furniture for e in open_[at:]):
                    close()
                del open_[at:]
            continue
        names = " ".join(filter(None, (x for m in NAMES.findall(part["names"]) for x in m)))
        named = bool(names and tag not in NAMELESS and FURNITURE_NAMES.search(names))
        main = any(e.main for e in open_)
        if tag in MAIN and not main:
            for e in open_:
                e.holds_main = True
        new = Element(tag, named or tag in FURNITURE or tag == "header" and not main, tag in MAIN, tag in MAIN and not main)
        if new.furniture and tag not in BLOCKS:
            close()
        open_.append(new)
    close()

    def kinds(reveal: bool) -> list[int]:
        hidden = lambda around: any(e.furniture and not (reveal and e.holds_main) for e in around)
        return [FURNISHING if hidden(around) else INSIDE if any(e.main for e in around) else BESIDE for _, around in blocks]

    found = kinds(False)
    if INSIDE not in found:
        found = kinds(True)
    return [(text, kind) for (text, _), kind in zip(blocks, found)]


def stretches(tokens: np.ndarray, pages: np.ndarray, length: int = REPEAT_WORDS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Where stretches of ``length`` tokens start, in sorted order, the number of each one's text, and the pages of each text.

    Suffixes are ranked by one token, then by pairs of ranks 1, 2, 4 ... apart;
    stretches never run from one page into the next.
    """
    n = len(tokens)
    rank, step = np.unique(tokens, return_inverse=True)[1].astype(np.int64), 1
    fits = np.zeros(n, dtype=bool)
    if n >= length:
        fits[: n - length + 1] = pages[: n - length + 1] == pages[length - 1 :]
    while step < length:
        after = np.full(n, -1, dtype=np.int64)
        after[: n - step] = rank[step:]
        rank = np.unique(rank * (n + 1) + after + 1, return_inverse=True)[1].astype(np.int64)
        step *= 2
    starts = np.flatnonzero(fits)
    order = starts[np.lexsort((pages[starts], rank[starts]))]  # the suffix array, cut at ``length`` tokens
    first = np.r_[True, rank[order][1:] != rank[order][:-1]][: len(order)]
    new_page = first | np.r_[True, pages[order][1:] != pages[order][:-1]][: len(order)]
    group = np.cumsum(first) - 1
    return order, group, np.bincount(group, weights=new_page).astype(np.int64)


def word_hashes(texts: list[str], kinds: list[int]) -> np.ndarray:
    """The hashes of a page's words outside its main element, in order."""
    words = [w for text, kind in zip(texts, kinds) if kind != INSIDE for w in text.split(" ")]
    return np.fromiter((xxhash.xxh64_intdigest(w.encode("utf-8", "replace")) for w in words), dtype=np.uint64, count=len(words)).view(np.int64)


def fingerprints(tokens: np.ndarray, starts: np.ndarray, length: int = REPEAT_WORDS) -> np.ndarray:
    """64-bit fingerprints of the stretches at ``starts``, the same in every group."""
    found = np.zeros(len(starts), dtype=np.uint64)
    for i in range(length):
        found = found * np.uint64(0x9E3779B97F4A7C15) + tokens[starts + i].view(np.uint64)
    return found.view(np.int64)


def _stream(group: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """The words of a group of pages in one stream, and the place of each word's page in the group."""
    words = group.column("words").combine_chunks()
    return words.flatten().to_numpy(zero_copy_only=False), np.repeat(np.arange(len(words)), words.value_lengths().to_numpy(zero_copy_only=False))


def _count_stretches(group: pa.Table) -> pa.Table:
    """On how many pages of the group each stretch occurs; nothing for the only group of a host, which counts its own."""
    tokens, page = _stream(group)
    found, count = np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)
    if group.column("groups")[0].as_py() > 1:
        order, number, count = stretches(tokens, page)
        found = fingerprints(tokens, order[np.searchsorted(number, np.arange(len(count)))])
    same = lambda name: pa.repeat(group.column(name)[0], len(count))
    return pa.table({"host": same("host"), "member": same("member"), "stretch": found, "n": count})


def _repeated_words(group: pa.Table, common: pa.Table) -> pa.Table:
    """``row, gone``: for each page with repeated words, which of its words outside the main element those are."""
    tokens, page = _stream(group)
    order, number, count = stretches(tokens, page)
    whole = group.column("groups")[0].as_py() == 1
    starts = order[count[number] >= REPEAT_PAGES if whole else np.isin(fingerprints(tokens, order), common.column("stretch").to_numpy())]
    edges = np.zeros(len(tokens) + 1, dtype=np.int64)
    np.add.at(edges, starts, 1)
    np.add.at(edges, starts + REPEAT_WORDS, -1)
    gone = np.cumsum(edges[:-1]) > 0
    ends = np.searchsorted(page, np.arange(group.num_rows + 1))
    hit = [i for i in range(group.num_rows) if gone[ends[i] : ends[i + 1]].any()]
    bits = [np.packbits(gone[ends[i] : ends[i + 1]]).tobytes() for i in hit]
    return pa.table({"row": group.column("row").take(pa.array(hit, pa.int64())), "gone": pa.array(bits, pa.binary())})


def _cleaned(texts: list[str], kinds: list[int], gone: bytes | None) -> str:
    """The blocks of a page without repeated words and furniture."""
    drop = iter(np.unpackbits(np.frombuffer(gone or b"", dtype=np.uint8)).tolist())
    kept = []
    for text, kind in zip(texts, kinds):
        if kind != INSIDE:
            text = " ".join([w for w in text.split(" ") if not next(drop, 0)])
        if text and kind != FURNISHING:
            kept.append(text)
    return "\n".join(kept)


def extract_text(pages: DataFrame, key: str = "page_id", url: str = "url", page: str = "html") -> DataFrame:
    """``<key>, <url>, text, n_chars`` for every page; the text's blocks are joined by line feeds.

    A page that is null or has no main text gives an empty string. Pages without
    a host form a host of their own. Keys may be null or repeated.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [page_blocks(x.as_py() or "") for x in batch.column("html")]
            texts, kinds = ([[b[i] for b in blocks] for blocks in found] for i in (0, 1))
            columns = [batch.column(c) for c in ("row", "key", "url", "host")]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(texts, pa.list_(pa.string())), pa.array(kinds, pa.list_(pa.int8()))], ["row", "key", "url", "host", "texts", "kinds"])

    rows = pages.select(F.monotonically_increasing_id().alias("row"), F.col(key).alias("key"), F.col(url).alias("url"), host_of(F.col(url)).alias("host"), F.col(page).alias("html"))
    kind = dict(rows.dtypes)["key"]
    blocks = stored(rows.mapInArrow(cut, f"row bigint, key {kind}, url string, host string, texts array<string>, kinds array<tinyint>"), "page-blocks")

    @F.arrow_udf("array<bigint>")
    def hashes(texts: pa.Array, kinds: pa.Array) -> pa.Array:
        return pa.array([word_hashes(t.as_py(), k.as_py()) for t, k in zip(texts, kinds)], pa.list_(pa.int64()))

    words = blocks.select("row", "host", hashes("texts", "kinds").alias("words")).filter(F.size("words") >= REPEAT_WORDS)
    sizes = words.groupBy("host").agg(F.ceil(F.sum(F.size("words").cast("bigint")) / GROUP_WORDS).alias("groups"))
    # one key for host and group, so that the pages of a large host are never together
    dealt = words.join(sizes, "host").select(
        "row", "host", "words", "groups", F.xxhash64("host", F.pmod(F.xxhash64("row"), F.col("groups"))).alias("member")
    )
    counted = dealt.groupBy("member").applyInArrow(_count_stretches, "host string, member bigint, stretch bigint, n bigint")
    pages_of = F.sum("n").over(Window.partitionBy("host", "stretch"))
    common = counted.withColumn("pages", pages_of).filter(F.col("pages") >= REPEAT_PAGES).select("member", "stretch")
    repeated = dealt.groupBy("member").cogroup(common.groupBy("member")).applyInArrow(_repeated_words, "row bigint, gone binary")

    @F.arrow_udf("string")
    def cleaned(texts: pa.Array, kinds: pa.Array, gone: pa.Array) -> pa.Array:
        return pa.array([_cleaned(t.as_py(), k.as_py(), g.as_py()) for t, k, g in zip(texts, kinds, gone)], pa.string())

    # repeated words matter only where text beside the main element may stay; other pages need not be moved
    beside = F.array_contains("kinds", BESIDE)
    joined = blocks.filter(beside).join(repeated, "row", "left")
    others = blocks.filter(~beside).withColumn("gone", F.lit(None).cast("binary"))
    columns = [F.col("key").alias(key), F.col("url").alias(url), cleaned("texts", "kinds", "gone").alias("text")]
    found = joined.select(*columns).unionByName(others.select(*columns))
    return found.withColumn("n_chars", F.length("text").cast("bigint"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main text of every page."""
    return extract_text(read_table(spark, folder, "pages"))
