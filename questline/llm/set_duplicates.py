"""Near-duplicate documents by the Jaccard similarity of their word shingles: MinHash with tensored bands.

Banding hashes every document into many tables, each keyed by a few minima.
Here the keys are pairs: one of ``HALVES`` left halves with one of ``HALVES``
right halves. ``2 * HALVES`` short bands, not ``HALVES`` squared, have to be
computed for as many tables. Two documents miss each other only if no left or
no right half agrees, which at the least similarity happens about once in 7,000 pairs.

Sharing a key only makes documents candidates. Candidates that hang together are
dealt into tiles of bounded size, in which full sets are compared. Documents
already known to be connected are not compared again, so that a group of near
copies costs little more than one pass over it, and no group is ever in one place.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from questline.llm.components import connected_components
from questline.llm.stored import stored
from questline.session import checkpoint_root
from questline.sources.tables import read_table

SHINGLE_WORDS = 3
SIMILARITY = 85  # percent
HALVES = 10
MINIMA = 3  # in each half
BLOCK_SHINGLES = 1 << 21  # a tile holds two blocks
NAMELESS = 1 << 62  # numbers of rows without a key start here

_ODD = np.random.default_rng(12).integers(0, 1 << 63, SHINGLE_WORDS + 2 * HALVES * MINIMA, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * _ODD[0]
    return x ^ (x >> np.uint64(29))


def shingles(text: bytes | None, words: int = SHINGLE_WORDS) -> np.ndarray:
    """The sorted 64-bit hashes of a text's distinct word shingles.

    A-Z are lower-cased and words are runs without ASCII white space. Fewer
    words than a shingle are one together; a text without words has none.
    """
    found = (text or b"").lower().split()
    if not found:
        return np.zeros(0, dtype=np.uint64)
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, found), dtype=np.uint64, count=len(found))
    size = min(words, len(hashes))
    total = np.full(len(hashes) - size + 1, size, dtype=np.uint64)
    for i in range(size):
        total = _mixed(total) + hashes[i : i + len(total)]
    return np.unique(_mixed(total))


def half_keys(hashes: np.ndarray) -> np.ndarray:
    """``HALVES`` left and then ``HALVES`` right half keys, each of ``MINIMA`` minima."""
    lowest = np.array([(hashes * odd).min() for odd in _ODD[SHINGLE_WORDS:]]).reshape(2 * HALVES, MINIMA)
    key = lowest[:, 0]
    for i in range(1, MINIMA):
        key = _mixed(key) + lowest[:, i]
    return key.view(np.int64)


def _sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes, names, halves = [], [], []
        for text in batch.column("text"):
            hashes = shingles(text.as_py())
            sizes.append(len(hashes))
            names.append(xxhash.xxh3_128_digest(hashes.tobytes()) if len(hashes) else None)
            halves.append(half_keys(hashes) if len(hashes) else None)
        yield pa.RecordBatch.from_arrays(
            [batch.column("id"), pa.array(sizes, pa.int64()), pa.array(names, pa.binary()), pa.array(halves, pa.list_(pa.int64()))],
            ["id", "n_shingles", "name", "halves"],
        )


def _candidates(nodes: DataFrame) -> DataFrame:
    """``node, family``: nodes that share a table key with others, and the smallest node that such steps lead to."""
    left = nodes.select("node", F.posexplode(F.slice("halves", 1, HALVES)).alias("i", "half"))
    shared = left.groupBy("i", "half").agg(F.count(F.lit(1)).alias("n")).filter("n > 1").select("i", "half")
    known = left.join(shared, ["i", "half"]).select("node").distinct()
    right = F.posexplode(F.slice("halves", HALVES + 1, HALVES)).alias("j", "other")
    halves = nodes.join(known, "node").select("node", "halves", F.posexplode(F.slice("halves", 1, HALVES)).alias("i", "half"))
    keys = halves.select("node", "i", "half", right).select("node", F.xxhash64("i", "half", "j", "other").alias("key"))
    first = keys.groupBy("key").agg(F.min("node").alias("first"), F.count(F.lit(1)).alias("n")).filter("n > 1").select("key", "first")
    met = keys.join(first, "key").filter("node > first").select("first", "node").distinct()
    led = connected_components(met, "first", "node").select("node", F.col("component").alias("family"))
    return led.union(led.select("family", "family").distinct())


def similar_links(sets: list[np.ndarray], percent: int = SIMILARITY) -> list[tuple[int, int]]:
    """Pairs of positions in ``sets`` that are at least ``percent`` similar and connect all that such pairs connect."""
    order = np.argsort([len(s) for s in sets], kind="stable")
    sizes = np.array([len(sets[i]) for i in order])
    ends = np.cumsum(sizes)
    universe, elements = np.unique(np.concatenate([sets[i] for i in order]), return_inverse=True)
    marked = np.zeros(len(universe), dtype=bool)
    group = np.arange(len(sets))
    links = []
    for x in range(len(sets) - 1):
        # a larger set can only be similar up to this size
        last = np.searchsorted(sizes, sizes[x] * 100 // percent, side="right")
        others = np.flatnonzero(group[x + 1 : last] != group[x]) + x + 1
        if not len(others):
            continue
        mine = elements[ends[x] - sizes[x] : ends[x]]
        marked[mine] = True
        starts = np.cumsum(sizes[others]) - sizes[others]
        places = np.arange(sizes[others].sum()) + np.repeat(ends[others] - sizes[others] - starts, sizes[others])
        common = np.add.reduceat(marked[elements[places]], starts, dtype=np.int64)
        marked[mine] = False
        close = others[100 * common >= percent * (sizes[x] + sizes[others] - common)]
        for joined, one in zip(*np.unique(group[close], return_index=True)):
            links.append((int(order[x]), int(order[close[one]])))
            group[group == joined] = group[x]
    return links


def _links_in_tile(tile: pa.Table) -> pa.Table:
    node = tile.column("node").to_numpy()
    links = similar_links([s.values.to_numpy().view(np.uint64) for s in tile.column("hashes")])
    a, b = np.array(links, dtype=np.int64).reshape(-1, 2).T
    return pa.table({"a": node[a], "b": node[b]})


def _links(sets: DataFrame) -> DataFrame:
    """``a, b``: similar nodes of each family; together they connect all that are similar step by step."""
    sides = sets.groupBy("family").agg(F.ceil(F.sum(F.size("hashes").cast("bigint")) / BLOCK_SHINGLES).cast("int").alias("side"))
    block = F.pmod(F.xxhash64("node"), F.col("side")).cast("int")
    tiles = sets.join(sides, "family").withColumn("block", block).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("side") - 1)))
    tile = F.xxhash64("family", F.least("block", "other"), F.greatest("block", "other")).alias("tile")
    return tiles.select(tile, "node", "hashes").groupBy("tile").applyInArrow(_links_in_tile, "a bigint, b bigint")


def _row_number(key: Column, text: Column) -> Column:
    """The key, or for rows without one a number above all keys that follows from the text."""
    return F.coalesce(key.cast("bigint"), F.lit(NAMELESS) + F.pmod(F.xxhash64(text), F.lit(NAMELESS >> 1)))


def near_sets(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``<key>, n_shingles, component_id, kept`` for every row of ``docs``.

    ``component_id`` is the smallest key that can be reached over texts that are
    at least 85 % similar, and ``kept`` tells the rows that stay when one of
    each component does. Texts without words are linked with nothing. Rows
    without a key are linked like others; where no row of a component has one,
    its ``component_id`` is null and one text stays. Different texts under one
    key count as linked if each has the smallest key of its equals.
    """
    checkpoint_root(docs.sparkSession)
    rows = docs.select(_row_number(F.col(key), F.col(text)).alias("id"), F.col(text).cast("binary").alias("text"))
    sketches = stored(rows.mapInArrow(_sketches, "id bigint, n_shingles bigint, name binary, halves array<bigint>"), "sketches")
    nodes = stored(sketches.filter("name is not null").groupBy("name").agg(F.min("id").alias("node"), F.any_value("halves").alias("halves")), "distinct-sets")

    @F.arrow_udf("array<bigint>")
    def hashes(texts: pa.Array) -> pa.Array:
        return pa.array([shingles(t.as_py()).view(np.int64) for t in texts], pa.list_(pa.int64()))

    candidates = _candidates(nodes)
    sets = stored(rows.join(candidates, rows["id"] == candidates["node"]).select("node", "family", hashes("text").alias("hashes")), "candidate-sets")
    groups = connected_components(_links(sets), "a", "b")
    labelled = nodes.join(groups, "node", "left").select("name", F.coalesce("component", "node").alias("component"))
    found = sketches.join(labelled, "name", "left").withColumn("component", F.coalesce("component", "id"))
    named = lambda c: F.when(F.col(c) < NAMELESS, F.col(c))
    return found.select(named("id").alias(key), "n_shingles", named("component").alias("component_id"), (F.col("id") == F.col("component")).alias("kept"))


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Group all documents whose texts are nearly the same sets of shingles."""
    return near_sets(read_table(spark, folder, "documents"))
