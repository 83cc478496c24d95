"""Ranked search for the best documents by their words, in K2-treaps.

A block of documents is a grid with a row for each term and a column for each
document. A K2-treap stores it as a compressed quadtree: every non-empty cell
has the largest impact found below it, and cells without postings take no
room. Frequent terms have neighbouring rows, so that empty areas are large.

A query follows the paths of all its terms down the tree together. Their
maxima, times the terms' weights, bound the score of any document in a range of
columns. The ranges with the highest bounds are opened first, and the search
of a block ends when no bound reaches the best scores found.

Blocks hold a bounded number of postings, are stored once and never move. Queries
are taken in parts of bounded size, and each part is sent to the blocks.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from questline.llm.stored import stored
from questline.sources.tables import read_table

BEST = 10
BLOCK_POSTINGS = 1 << 20
BLOCK_DOCUMENTS = 1 << 15
PART_TERMS = 1 << 18  # terms of the queries that one task holds
WAVE = 64  # ranges opened at once
FRONTIER = 1 << 22  # cells waiting at once; beyond, the deepest ranges are opened first
STEP = 3922  # inner maxima are rounded up to steps of 1/255 of the largest impact

_WORD = [b for b in range(256) if b >= 0x80 or chr(b).isalnum()]
WORDS = bytes(ord(chr(b).lower()) if b < 0x80 else b for b in range(256)).translate(bytes(b if b in _WORD else 32 for b in range(256)))
MARKS = bytes(120 if b in _WORD else 32 for b in range(256))


def terms_of(text: bytes) -> list[bytes]:
    """Runs of ASCII letters, digits and non-ASCII characters, with A-Z in lower case."""
    return text.translate(WORDS).split()


def term_count(text: Column) -> Column:
    """The number of terms of each text, repeats included; 0 for a null text."""

    @F.arrow_udf("bigint")
    def counted(texts: pa.Array) -> pa.Array:
        return pa.array([(b" " + (t.as_py() or b"").translate(MARKS)).count(b" x") for t in texts], pa.int64())

    return counted(text.cast("binary"))


def impacts(tf: np.ndarray, length: np.ndarray) -> np.ndarray:
    """What each occurrence count adds to a score, before the term's weight; below 1,000,000."""
    return 1_000_000_000 * tf // (1000 * tf + 8 * length)


def _spread(x: np.ndarray) -> np.ndarray:
    """The bits of 32-bit numbers moved to the even places."""
    x = x.astype(np.uint64)
    for shift, mask in ((16, 0x0000FFFF0000FFFF), (8, 0x00FF00FF00FF00FF), (4, 0x0F0F0F0F0F0F0F0F), (2, 0x3333333333333333), (1, 0x5555555555555555)):
        x = (x | x << np.uint64(shift)) & np.uint64(mask)
    return x


class Treap:
    """The quadtree of one block of documents.

    ``bits`` tells, four children at a time and level by level, which cells are
    there. The children of the n-th cell that is there begin at 4n. ``maxima``
    belongs to the inner cells and ``tf`` to the single postings, in that order.
    """

    def __init__(self, height: int, bits: np.ndarray, maxima: np.ndarray, tf: np.ndarray, length: np.ndarray):
        self.height, self.maxima, self.tf, self.length = height, maxima, tf, length
        self.absent = len(bits)
        self.bits = np.concatenate([bits, np.zeros(4, dtype=np.uint8)])
        self.rank = np.cumsum(self.bits, dtype=np.int32)

    @classmethod
    def built(cls, rows: np.ndarray, columns: np.ndarray, tf: np.ndarray, length: np.ndarray) -> Treap:
        height = max(int(rows.max()), int(columns.max()), 1).bit_length()
        cells = _spread(rows) << np.uint64(1) | _spread(columns)
        order = np.argsort(cells)
        cells, tf = cells[order], tf[order]
        highest = -(-impacts(tf.astype(np.int64), length[columns[order]]) // STEP)
        bits, maxima = [], []
        for level in range(height):
            parents = cells >> np.uint64(2)
            first = np.flatnonzero(np.r_[True, parents[1:] != parents[:-1]])
            children = np.zeros(4 * len(first), dtype=np.uint8)
            which = np.repeat(np.arange(len(first)), np.diff(np.r_[first, len(cells)]))
            children[4 * which + (cells & np.uint64(3)).astype(np.int64)] = 1
            bits.append(children)
            if level:
                maxima.append(highest.astype(np.uint8))
            cells, highest = parents[first], np.maximum.reduceat(highest, first)
        none = np.zeros(0, dtype=np.uint8)
        return cls(height, np.concatenate(bits[::-1]), np.concatenate([none, *maxima[::-1]]), tf.astype(np.int32), length)

    def best(self, rows: np.ndarray, weights: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Columns and scores of all documents that may be among the ``k`` best for these terms, and few others."""
        found, scores = np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)
        at = np.zeros((1, len(rows)), dtype=np.int64)  # where the children of each term's cell begin
        level, column, bound = np.zeros(1, dtype=np.int64), np.zeros(1, dtype=np.int64), np.full(1, np.iinfo(np.int64).max)
        while True:
            least = np.partition(scores, -k)[-k] if len(scores) >= k else 1
            open_ = np.flatnonzero(bound >= least)
            if not len(open_):
                return found[scores >= least], scores[scores >= least]
            if len(open_) > WAVE:
                urgent = level[open_] if len(open_) * len(rows) > FRONTIER else bound[open_]
                open_ = open_[np.argsort(-urgent, kind="stable")]
            now, later = open_[:WAVE], open_[WAVE:]
            child = at[now] + 2 * (rows >> (self.height - 1 - level[now])[:, None] & 1)
            child = np.concatenate([child, child + 1])
            next_level, next_column = np.tile(level[now] + 1, 2), np.concatenate([2 * column[now], 2 * column[now] + 1])
            there, nth = self.bits[child] == 1, self.rank[child].astype(np.int64)
            last = next_level == self.height
            if last.any():
                tf = np.where(there[last], self.tf[np.where(there[last], nth[last] - 1 - len(self.maxima), 0)], 0).astype(np.int64)
                docs = next_column[last]
                total = np.where(tf > 0, impacts(tf, self.length[np.minimum(docs, len(self.length) - 1)][:, None]), 0) @ weights
                hit = total > 0
                found, scores = np.concatenate([found, docs[hit]]), np.concatenate([scores, total[hit]])
            inner = ~last
            there, nth = there[inner], nth[inner]
            highest = np.zeros(there.shape, dtype=np.int64)
            highest[there] = self.maxima[nth[there] - 1]
            at = np.concatenate([at[later], np.where(there, 4 * nth, self.absent)])
            level, column = np.concatenate([level[later], next_level[inner]]), np.concatenate([column[later], next_column[inner]])
            bound = np.concatenate([bound[later], highest @ weights * STEP])


def _packed(values: np.ndarray) -> bytes:
    return zstandard.compress(values.tobytes(), 1)


def _unpacked(data: bytes, kind: type) -> np.ndarray:
    return np.frombuffer(zstandard.decompress(data), dtype=kind)


INDEX = "block bigint, height int, n_bits bigint, terms binary, df binary, docs binary, length binary, bits binary, maxima binary, tf binary"


def index_documents(docs: DataFrame, documents: int, terms: int, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The treaps of all documents with terms, stored; ``documents`` and ``terms`` are the totals of the collection.

    Terms are known by their 64-bit hashes.
    """

    def build(ids: list[int], counts: list[Counter], number: int) -> pa.RecordBatch:
        vocabulary: defaultdict[bytes, int] = defaultdict()
        vocabulary.default_factory = vocabulary.__len__
        sizes = [len(c) for c in counts]
        term = np.fromiter((vocabulary[t] for c in counts for t in c), dtype=np.int64, count=sum(sizes))
        tf = np.fromiter((n for c in counts for n in c.values()), dtype=np.int64, count=sum(sizes))
        length = np.array([10 + 90 * sum(c.values()) * documents // terms for c in counts], dtype=np.int64)
        df = np.bincount(term)
        order = np.argsort(-df, kind="stable")
        row = np.empty(len(order), dtype=np.int64)
        row[order] = np.arange(len(order))
        treap = Treap.built(row[term], np.repeat(np.arange(len(ids)), sizes), tf, length)
        hashes = np.fromiter(map(xxhash.xxh64_intdigest, vocabulary), dtype=np.uint64, count=len(vocabulary))
        parts = [hashes[order], df[order].astype(np.int32), np.array(ids, dtype=np.int64), length, np.packbits(treap.bits[: treap.absent]), treap.maxima, treap.tf]
        row_values = [(TaskContext.get().partitionId() << 32) + number, treap.height, treap.absent, *map(_packed, parts)]
        return pa.RecordBatch.from_pylist([dict(zip(schema.names, row_values))], schema)

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, counts, postings, number = [], [], 0, 0
        for batch in batches:
            for i, t in zip(batch.column("id"), batch.column("text")):
                count = Counter(terms_of(t.as_py()))
                if not count:
                    continue
                ids.append(i.as_py())
                counts.append(count)
                postings += len(count)
                if postings >= BLOCK_POSTINGS or len(ids) >= BLOCK_DOCUMENTS:
                    yield build(ids, counts, number)
                    ids, counts, postings, number = [], [], 0, number + 1
        if ids:
            yield build(ids, counts, number)

    schema = pa.schema([(n, {"bigint": pa.int64(), "int": pa.int32()}.get(t, pa.binary())) for n, t in (c.split() for c in INDEX.split(", "))])
    rows = docs.select(F.col(key).cast("bigint").alias("id"), F.col(text).cast("binary").alias("text")).filter("id is not null and text is not null")
    return stored(rows.mapInArrow(blocks, INDEX), "lexical-index")


def _asked(items: DataFrame, key: str, text: str) -> Iterator[dict[int | None, np.ndarray]]:
    """The distinct term hashes of each item, in parts of about ``PART_TERMS`` terms."""

    @F.arrow_udf("array<bigint>")
    def hashes(texts: pa.Array) -> pa.Array:
        found = [np.array([xxhash.xxh64_intdigest(t) for t in set(terms_of(x.as_py() or b""))], dtype=np.uint64).view(np.int64) for x in texts]
        return pa.array(found, pa.list_(pa.int64()))

    terms = stored(items.select(F.col(key).cast("bigint").alias("item"), hashes(F.col(text).cast("binary")).alias("terms")), "lexical-items")
    parts = -(-(terms.agg(F.sum(F.size("terms"))).first()[0] or 0) // PART_TERMS)
    for part in range(parts):
        found: dict[int | None, np.ndarray] = {}
        for r in terms.filter(F.pmod(F.xxhash64("item"), F.lit(parts)) == part).toLocalIterator():
            found[r.item] = np.union1d(found.get(r.item, np.zeros(0, dtype=np.uint64)), np.array(r.terms, dtype=np.int64).view(np.uint64))
        if found:
            yield found


def _document_frequencies(index: DataFrame, asked: np.ndarray) -> np.ndarray:
    """How many documents hold each asked term."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(asked), dtype=np.int64)
        for batch in batches:
            for terms, df in zip(batch.column("terms"), batch.column("df")):
                _, mine, theirs = np.intersect1d(asked, _unpacked(terms.as_py(), np.uint64), return_indices=True)
                total[mine] += _unpacked(df.as_py(), np.int32)[theirs]
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], ["term", "df"])

    df = np.zeros(len(asked), dtype=np.int64)
    counted = index.select("terms", "df").mapInArrow(count, "term bigint, df bigint").groupBy("term").agg(F.sum("df").alias("df"))
    for r in counted.collect():
        df[r.term] = r.df
    return df


def _found(index: DataFrame, asked: dict[int | None, np.ndarray], weights: np.ndarray, known: np.ndarray, k: int) -> DataFrame:
    """Each block's best documents for each item."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in batch.to_pylist():
                get = lambda name, kind: _unpacked(block[name], kind)
                bits = np.unpackbits(get("bits", np.uint8))[: block["n_bits"]]
                treap = Treap(block["height"], bits, get("maxima", np.uint8), get("tf", np.int32), get("length", np.int64))
                row = np.full(len(known), -1, dtype=np.int64)
                _, mine, theirs = np.intersect1d(known, get("terms", np.uint64), return_indices=True)
                row[mine] = theirs
                docs = get("docs", np.int64)
                for item, terms in asked.items():
                    place = np.searchsorted(known, terms)
                    place = place[(row[place] >= 0) & (weights[place] > 0)]
                    if len(place):
                        columns, scores = treap.best(row[place], weights[place], k)
                        best = np.lexsort((docs[columns], -scores))[:k]
                        items = pa.array([item] * len(best), pa.int64())
                        yield pa.RecordBatch.from_arrays([items, pa.array(docs[columns][best]), pa.array(scores[best])], ["item", "doc", "score"])

    return index.mapInArrow(search, "item bigint, doc bigint, score bigint")


def ranked(docs: DataFrame, items: DataFrame, k: int = BEST, doc_key: str = "doc_id", item_key: str = "item_id", text: str = "text") -> DataFrame:
    """``<item_key>, rank, <doc_key>, score``: the ``k`` documents with the highest scores above 0 for every item.

    The score adds up, over the distinct terms of an item, the term's weight
    times its impact, which grows with its occurrences in the document and
    falls with the document's length. Ties go to the smaller key. Null texts
    have no terms, documents without a key are not found, and rows of ``items``
    that share a key are one item. Repeated document rows are found repeatedly.
    """
    counted = docs.filter(F.col(doc_key).isNotNull()).select(term_count(F.col(text)).alias("n")).agg(F.count_if(F.col("n") > 0), F.sum("n")).first()
    documents, terms = counted[0], counted[1] or 0
    parts = []
    if documents:
        index = index_documents(docs, documents, terms, doc_key, text)
        for asked in _asked(items, item_key, text):
            known = np.unique(np.concatenate([*asked.values()]))
            df = _document_frequencies(index, known)
            weights = np.floor(1000 * np.log((2 * documents + 2) / (2 * df + 1))).astype(np.int64)
            parts.append(_found(index, asked, weights, known, k))
    if not parts:
        return docs.sparkSession.createDataFrame([], f"{item_key} bigint, rank int, {doc_key} bigint, score bigint")
    order = Window.partitionBy("item").orderBy(F.desc("score"), "doc")
    best = reduce(DataFrame.unionByName, parts).withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
    return best.select(F.col("item").alias(item_key), "rank", F.col("doc").alias(doc_key), "score")


def benchmark_matches(spark: SparkSession, folder: str) -> DataFrame:
    """The ten best documents for each benchmark item."""
    return ranked(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
