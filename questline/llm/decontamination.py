"""Removal of benchmark text from training documents.

The normalised test items form one generalised suffix automaton over words.
Streaming a document through it gives, at every word, the longest stretch
ending there that some item contains. Words of stretches of at least
``window`` words are hits; so are whole occurrences of shorter items.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from questline.sources.tables import read_table

WINDOW = 10
BLOCK_WORDS = 500_000  # of items in one automaton; more items are matched in several passes
MAX_COVERAGE = 0.5

# a-z, 0-9 and all bytes of non-ASCII characters stand for themselves, A-Z are lower-cased, the rest separates words
WORD_BYTES = bytes(b if b >= 0x80 or 48 <= b <= 57 or 97 <= b <= 122 else b + 32 if 65 <= b <= 90 else 32 for b in range(256))
WORD = re.compile(rb"[0-9A-Za-z\x80-\xff]+")


def words_of(text: str | None) -> list[bytes]:
    return (text or "").encode().translate(WORD_BYTES).split()


@dataclass
class ItemAutomaton:
    """Suffix automaton of several word sequences; ``add`` all items, then ``finish``."""

    window: int = WINDOW
    vocabulary: dict[bytes, int] = field(default_factory=dict)
    steps: list[dict[int, int]] = field(default_factory=lambda: [{}])
    links: list[int] = field(default_factory=lambda: [-1])
    sizes: list[int] = field(default_factory=lambda: [0])
    items: list[tuple[str | None, list[int]]] = field(default_factory=list)

    def _state(self, size: int, steps: dict[int, int], link: int) -> int:
        self.sizes.append(size)
        self.steps.append(steps)
        self.links.append(link)
        return len(self.sizes) - 1

    def _split(self, p: int, word: int, q: int) -> int:
        """The state for the strings of ``q`` that ``p`` extends by ``word``."""
        if self.sizes[q] == self.sizes[p] + 1:
            return q
        copy = self._state(self.sizes[p] + 1, dict(self.steps[q]), self.links[q])
        self.links[q] = copy
        while p >= 0 and self.steps[p].get(word) == q:
            self.steps[p][word] = copy
            p = self.links[p]
        return copy

    def add(self, item_id: str | None, words: list[bytes]) -> None:
        if not words:
            return
        codes = [self.vocabulary.setdefault(w, len(self.vocabulary)) for w in words]
        self.items.append((item_id, codes))
        last = 0
        for word in codes:
            if word in self.steps[last]:
                last = self._split(last, word, self.steps[last][word])
                continue
            new, p = self._state(self.sizes[last] + 1, {}, 0), last
            while p >= 0 and word not in self.steps[p]:
                self.steps[p][word] = new
                p = self.links[p]
            if p >= 0:
                self.links[new] = self._split(p, word, self.steps[p][word])
            last = new

    def finish(self) -> None:
        """Note which items hold each state's strings, and where short items end."""
        self.holders: list[list[str]] = [[] for _ in self.sizes]
        self.short: list[list[tuple[int, str | None]]] = [[] for _ in self.sizes]
        seen = [-1] * len(self.sizes)
        for n, (item_id, codes) in enumerate(self.items):
            state = 0
            for word in codes:
                state = self.steps[state][word]
                p = state
                while p > 0 and seen[p] != n:
                    seen[p] = n
                    if item_id is not None:
                        self.holders[p].append(item_id)
                    p = self.links[p]
            if len(codes) < self.window:
                self.short[state].append((len(codes), item_id))
        self.at_window = [0] * len(self.sizes)
        for s in sorted(range(1, len(self.sizes)), key=self.sizes.__getitem__):
            link = self.links[s]
            self.short[s] = self.short[s] + self.short[link]
            self.at_window[s] = s if self.sizes[link] < self.window else self.at_window[link]
        self.least = min((min(len(c), self.window) for _, c in self.items), default=self.window)

    def match(self, words: list[bytes]) -> tuple[list[tuple[int, int]], set[str]]:
        """Merged spans of hit words and the items that hit them."""
        get = self.vocabulary.get
        codes = np.fromiter((get(w, -1) for w in words), dtype=np.int64, count=len(words))
        edges = np.flatnonzero(np.diff(np.r_[False, codes >= 0, False]))  # a foreign word leads back to the root
        spans: list[tuple[int, int]] = []
        found: set[str] = set()
        steps, links, sizes, window = self.steps, self.links, self.sizes, self.window
        for a, b in zip(edges[::2].tolist(), edges[1::2].tolist()):
            if b - a < self.least:
                continue
            state = size = 0
            for i, word in enumerate(codes[a:b].tolist(), a + 1):
                while state and word not in steps[state]:
                    state = links[state]
                    size = sizes[state]
                if word in steps[state]:
                    state = steps[state][word]
                    size += 1
                hit = size if size >= window else 0
                if hit:
                    found.update(self.holders[self.at_window[state]])
                for length, item_id in self.short[state]:
                    if length <= size:
                        hit = max(hit, length)
                        found.update([item_id] if item_id is not None else [])
                if hit:
                    start = i - hit
                    while spans and spans[-1][1] >= start:
                        start = min(start, spans.pop()[0])
                    spans.append((start, i))
        return spans, found


def automata(items: DataFrame, key: str = "item_id", text: str = "text", window: int = WINDOW, block_words: int = BLOCK_WORDS) -> Iterator[ItemAutomaton]:
    """Automata that together hold all items, each of about ``block_words`` words at most.

    Items are fetched partition by partition, so the driver holds one block.
    """
    rows = items.select(F.col(key).cast("string").alias("id"), F.col(text).alias("text")).filter("text is not null")
    automaton, total = ItemAutomaton(window), 0
    for row in rows.toLocalIterator():
        words = words_of(row["text"])
        automaton.add(row["id"], words)
        total += len(words)
        if total >= block_words:
            automaton.finish()
            yield automaton
            automaton, total = ItemAutomaton(window), 0
    automaton.finish()
    yield automaton


MATCH = "struct<n_words: bigint, spans: array<struct<first: bigint, last: bigint>>, items: array<string>, rest: string>"


def matches(spark: SparkSession, text: Column, items: DataFrame, window: int = WINDOW, block_words: int = BLOCK_WORDS) -> Column:
    """For each text its number of words, the merged spans of hit words (``last`` excluded) and the sorted ids of their items.

    ``rest`` is the text without the spans, or null where none was found.
    Items without an id hit words but are not listed. A null text has no words.
    """
    blocks = [spark.sparkContext.broadcast(a) for a in automata(items, window=window, block_words=block_words)]

    @F.arrow_udf(MATCH)
    def match(texts: pa.Array) -> pa.Array:
        rows = []
        for t in texts:
            words = words_of(t.as_py())
            spans: list[tuple[int, int]] = []
            found: set[str] = set()
            for block in blocks:
                more, ids = block.value.match(words)
                spans += more
                found |= ids
            spans = merged(spans)
            rest = without_spans(t.as_py(), spans) if spans else None
            rows.append({"n_words": len(words), "spans": [{"first": a, "last": b} for a, b in spans], "items": sorted(found), "rest": rest})
        return pa.array(rows, pa.struct([("n_words", pa.int64()), ("spans", pa.list_(pa.struct([("first", pa.int64()), ("last", pa.int64())]))), ("items", pa.list_(pa.string())), ("rest", pa.string())]))

    return match.asNondeterministic()(text)


def merged(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    out: list[tuple[int, int]] = []
    for a, b in sorted(spans):
        if out and a <= out[-1][1]:
            out[-1] = (out[-1][0], max(b, out[-1][1]))
        else:
            out.append((a, b))
    return out


def hit_words(match: Column) -> Column:
    return F.aggregate(match["spans"], F.lit(0).cast("bigint"), lambda n, s: n + s["last"] - s["first"])


def without_spans(text: str, spans: list[tuple[int, int]]) -> str:
    """The text without the words of the spans and what stands between them."""
    data = text.encode()
    places = [m.span() for m in WORD.finditer(data)]
    kept, at = [], 0
    for first, last in spans:
        kept.append(data[at : places[first][0]])
        at = places[last - 1][1]
    return b"".join([*kept, data[at:]]).decode()


def decontaminate(docs: DataFrame, items: DataFrame, text: str = "text", max_coverage: float = MAX_COVERAGE) -> DataFrame:
    """``docs`` without benchmark passages.

    Hit spans are cut out of a text. A document of whose words more than
    ``max_coverage`` are hits is dropped. Other documents stay as they are.
    """
    found = docs.withColumn("_match", matches(docs.sparkSession, F.col(text), items))
    kept = found.filter(hit_words(F.col("_match")) <= F.col("_match.n_words") * max_coverage)
    return kept.withColumn(text, F.coalesce("_match.rest", text)).drop("_match")


def document_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document is benchmark text, and from which items."""
    docs, items = read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark")
    found = docs.select("doc_id", matches(spark, F.col("text"), items).alias("match"))
    hits = found.select("doc_id", F.col("match.n_words"), hit_words(F.col("match")).alias("n_hit"), F.col("match.items").alias("items"))
    return hits.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"),
    )
