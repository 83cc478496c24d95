"""Mixing document sources to target weights.

The words of each source are packed, document after document, into blocks of a
fixed length. A mix is a sequence of slots in shards. Every shard draws how
many slots each source gets; the draws are multinomial, conditioned on the
number of blocks each source must give in all. The n-th slot of a source takes
the n-th index of a pseudorandom permutation of its blocks, with a new
permutation after each pass over them, so no block is used twice before all
are used once. Shards, slots and permutations follow from the seed alone, and
any task can make any shard.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from questline.sources.tables import read_table

WEIGHTS = (5.0, 2.0, 1.0)
MAX_REPEATS = 3.0
BLOCK_WORDS = 128
SHARD_SLOTS = 4096
BUCKET_ROWS = 20_000
SEED = 7
EXACT_DRAW = 1_000_000_000  # the largest population NumPy draws from without replacement
WORD = re.compile(rb"[^\x20\x09-\x0D]+")


@dataclass(frozen=True)
class Source:
    """What the mix takes of one source: ``slots`` of its ``blocks``."""

    number: int
    name: str | None
    size: int
    target: float
    blocks: int
    slots: int


def word_count(text: Column) -> Column:
    """Runs without ASCII white space; 0 for null."""

    @F.arrow_udf("bigint")
    def count(texts: pa.Array) -> pa.Array:
        return pa.array([len(t.as_py().encode().split()) if t.is_valid else 0 for t in texts], pa.int64())

    return count.asNondeterministic()(text)


def share_out(sizes: list[int], weights: list[float], max_repeats: float = MAX_REPEATS) -> list[float]:
    """Targets that share the total size by weight, none above ``max_repeats`` times its source's size.

    What a capped source cannot take is shared again by weight among the others.
    """
    targets = [0.0] * len(sizes)
    open_ = [i for i, s in enumerate(sizes) if s > 0]
    left = float(sum(sizes))
    while open_:
        total = sum(weights[i] for i in open_)
        full = [i for i in open_ if left * weights[i] / total > max_repeats * sizes[i]]
        if not full:
            for i in open_:
                targets[i] = left * weights[i] / total
            break
        for i in full:
            targets[i] = max_repeats * sizes[i]
        left -= sum(targets[i] for i in full)
        open_ = [i for i in open_ if i not in set(full)]
    return targets


def plan_sources(sizes: dict[str | None, int], weights: tuple[float, ...] = WEIGHTS, max_repeats: float = MAX_REPEATS, block_words: int = BLOCK_WORDS) -> list[Source]:
    """Sources in code-point order, null last, with ``weights`` repeating over them."""
    names = sorted((n for n in sizes if n is not None)) + [None] * (None in sizes)
    amounts = [sizes[n] for n in names]
    targets = share_out(amounts, [weights[i % len(weights)] for i in range(len(names))], max_repeats)
    plan = []
    for i, (name, size, target) in enumerate(zip(names, amounts, targets)):
        blocks = -(-size // block_words)
        slots = min(round(target * blocks / size), math.floor(max_repeats * blocks)) if size else 0
        plan.append(Source(i, name, size, target, blocks, slots))
    return plan


def shuffled(index: np.ndarray, n: int, key: np.ndarray) -> np.ndarray:
    """A pseudorandom permutation of ``0 .. n-1`` for each ``key``, at the places ``index``.

    A four-round Feistel network permutes the next power of four; places that
    fall outside are sent through it again.
    """
    half = np.uint64(max(1, (max(n - 1, 1).bit_length() + 1) // 2))
    mask = (np.uint64(1) << half) - np.uint64(1)
    out, todo = index.astype(np.uint64), np.arange(len(index))
    while len(todo):
        left, right = out[todo] >> half, out[todo] & mask
        for step in range(4):
            x = (right + key[todo] * np.uint64(0x9E3779B97F4A7C15) + np.uint64(step + 1)) * np.uint64(0xBF58476D1CE4E5B9)
            x = (x ^ (x >> np.uint64(31))) * np.uint64(0x94D049BB133111EB)
            left, right = right, left ^ ((x >> np.uint64(29)) & mask)
        out[todo] = left << half | right
        todo = todo[out[todo] >= n]
    return out.astype(np.int64)


def _part(counts: np.ndarray, slots: int, seed: list[int]) -> np.ndarray:
    """Of ``counts`` slots by source, how many fall into the first ``slots``."""
    total = int(counts.sum())
    if total < EXACT_DRAW:
        return np.random.default_rng(seed).multivariate_hypergeometric(counts, slots, method="marginals")
    exact = counts * (slots / total)  # beyond that size the spread of a draw no longer shows
    part = np.floor(exact).astype(np.int64)
    short = slots - int(part.sum())
    part[np.argsort(part - exact, kind="stable")[:short]] += 1
    return part


def draw_shard(shard: int, shards: int, slots: np.ndarray, shard_slots: int, seed: int) -> tuple[np.ndarray, np.ndarray]:
    """How many slots each source has in one shard, and how many it has in the shards before.

    The slots of all shards are halved again and again towards this one; each
    half is drawn with a seed of its own, so that all tasks agree.
    """
    low, high, counts, before = 0, shards, slots.copy(), np.zeros_like(slots)
    while high - low > 1:
        middle = (low + high) // 2
        left = _part(counts, (middle - low) * shard_slots, [seed, low, high])
        if shard < middle:
            high, counts = middle, left
        else:
            low, before, counts = middle, before + left, counts - left
    return counts, before


def mix_slots(spark: SparkSession, plan: list[Source], shard_slots: int = SHARD_SLOTS, seed: int = SEED) -> DataFrame:
    """``slot, source_no, block``: the block of each slot of the mix.

    Spark sees only the few rows of shards behind it, so joins need a hint not to
    broadcast it.
    """
    slots = np.array([s.slots for s in plan], dtype=np.int64)
    blocks = [s.blocks for s in plan]
    shards = -(-int(slots.sum()) // shard_slots) if len(plan) else 0

    def draw(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard in batch.column(0).to_pylist():
                counts, before = draw_shard(shard, shards, slots, shard_slots, seed)
                source, block = [], []
                for i in np.flatnonzero(counts).tolist():
                    turn = before[i] + np.arange(counts[i])
                    key = (turn // blocks[i] * len(plan) + i + seed).astype(np.uint64)
                    source.append(np.full(counts[i], i))
                    block.append(shuffled(turn % blocks[i], blocks[i], key))
                order = np.random.default_rng([seed, shard]).permutation(int(counts.sum()))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(shard * shard_slots + order), pa.array(np.concatenate(source)), pa.array(np.concatenate(block))],
                    ["slot", "source_no", "block"],
                )

    return spark.range(shards).mapInArrow(draw, "slot bigint, source_no bigint, block bigint")


@dataclass(frozen=True)
class Packing:
    """Documents with their place in the word stream of their source, and the plan of the mix."""

    docs: DataFrame  # doc, source_no, size, start and the carried columns
    plan: list[Source]


def pack(docs: DataFrame, key: str = "doc_id", text: str = "text", source: str = "source", carry: tuple[str, ...] = (),
         weights: tuple[float, ...] = WEIGHTS, max_repeats: float = MAX_REPEATS, block_words: int = BLOCK_WORDS) -> Packing:
    """Line up the words of every source.

    Within a source the documents stand by hash bucket and key, so that a source
    of any size is summed up in many tasks.
    """
    rows = docs.select(F.col(key).alias("doc"), F.col(source).alias("source"), word_count(F.col(text)).alias("size"), *[F.col(c).alias(f"with_{c}") for c in carry])
    sizes = docs.select(F.col(source).alias("source"), word_count(F.col(text)).alias("size")).groupBy("source").agg(F.sum("size").alias("size"), F.count(F.lit(1)).alias("rows")).collect()
    plan = plan_sources({r["source"]: r["size"] for r in sizes}, weights, max_repeats, block_words)
    spark = docs.sparkSession
    numbers = spark.createDataFrame([(s.number, s.name) for s in plan], "source_no bigint, source string")
    buckets = max(1, -(-sum(r["rows"] for r in sizes) // BUCKET_ROWS))
    rows = rows.join(F.broadcast(numbers), rows["source"].eqNullSafe(numbers["source"])).drop("source")
    rows = rows.withColumn("bucket", F.pmod(F.xxhash64("doc"), F.lit(buckets)))
    inside = Window.partitionBy("source_no", "bucket").orderBy("doc", "size").rowsBetween(Window.unboundedPreceding, -1)
    earlier = Window.partitionBy("source_no").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)  # a row per bucket
    lengths = rows.groupBy("source_no", "bucket").agg(F.sum("size").alias("length"))
    offsets = lengths.select("source_no", "bucket", F.coalesce(F.sum("length").over(earlier), F.lit(0)).alias("offset"))
    placed = rows.withColumn("within", F.coalesce(F.sum("size").over(inside), F.lit(0))).join(offsets, ["source_no", "bucket"])
    return Packing(placed.withColumn("start", F.col("offset") + F.col("within")).drop("offset", "within", "bucket"), plan)


def words_taken(docs: DataFrame, block_words: int = BLOCK_WORDS) -> DataFrame:
    """``doc_id, size, source_size, target, taken`` for every document.

    ``taken`` counts the words the mix takes of a document, repeats included.
    Texts that are null or without words have size 0 and give nothing. Keys may
    be null or repeated: every row of ``docs`` has a row of its own.
    """
    packing = pack(docs, block_words=block_words)
    spark = docs.sparkSession
    known = spark.createDataFrame([(s.number, s.size, s.target) for s in packing.plan], "source_no bigint, source_size bigint, target double")
    uses = mix_slots(spark, packing.plan).groupBy("source_no", "block").agg(F.count(F.lit(1)).alias("uses"))
    end = F.col("start") + F.col("size")
    # no two documents with words start at one place of a source, so rows that share a key stay apart
    parts = packing.docs.filter("size > 0").withColumn("block", F.explode(F.sequence(F.floor(F.col("start") / block_words), F.floor((end - 1) / block_words))))
    overlap = F.least(end, (F.col("block") + 1) * block_words) - F.greatest("start", F.col("block") * block_words)
    taken = parts.join(uses.hint("merge"), ["source_no", "block"], "left").groupBy("doc", "source_no", "size", "start").agg(F.coalesce(F.sum(overlap * F.col("uses")), F.lit(0)).alias("taken"))
    nothing = packing.docs.filter("size = 0").select("doc", "source_no", "size", "start", F.lit(0).cast("bigint").alias("taken"))
    return taken.unionByName(nothing).join(F.broadcast(known), "source_no").select(F.col("doc").alias("doc_id"), "size", "source_size", "target", "taken")


def _pieces(block_words: int) -> Column:
    """``array<struct<block, start, text>>``: a document's text cut where blocks end."""

    @F.arrow_udf("array<struct<block: bigint, start: bigint, text: string>>")
    def cut(texts: pa.Array, starts: pa.Array) -> pa.Array:
        # flat columns: a batch of nested Python rows would take several times the memory of its texts
        blocks: list[int] = []
        begins: list[int] = []
        pieces: list[bytes] = []
        ends = [0]
        for t, start in zip(texts, starts.to_pylist()):
            data = t.as_py().encode() if t.is_valid else b""
            places = [m.start() for m in WORD.finditer(data)]
            first = -start % block_words
            cuts = sorted({0, *range(first, len(places), block_words)}) if places else []
            bounds = [places[c] if c else 0 for c in cuts] + [len(data)]
            blocks += [(start + c) // block_words for c in cuts]
            begins += [start + c for c in cuts]
            pieces += [data[a:b] for a, b in zip(bounds, bounds[1:])]
            ends.append(len(pieces))
        parts = pa.StructArray.from_arrays([pa.array(blocks, pa.int64()), pa.array(begins, pa.int64()), pa.array(pieces, pa.binary()).cast(pa.string())], ["block", "start", "text"])
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), parts)

    return cut(F.col("with_text"), F.col("start"))


def mixed_blocks(docs: DataFrame, block_words: int = BLOCK_WORDS) -> DataFrame:
    """The mix itself: ``doc_id, text, lang, source, n_chars``, one row per slot.

    ``doc_id`` is the slot's number, so ascending order is the order of the mix.
    ``lang`` is that of the first document in the block.
    """
    packing = pack(docs, carry=("text", "lang"), block_words=block_words)
    spark = docs.sparkSession
    names = spark.createDataFrame([(s.number, s.name) for s in packing.plan], "source_no bigint, source string")
    parts = packing.docs.filter("size > 0").select("source_no", F.col("with_lang").alias("lang"), F.explode(_pieces(block_words)).alias("part"))
    piece = F.struct("part.start", "part.text", "lang")
    blocks = parts.groupBy("source_no", F.col("part.block").alias("block")).agg(F.array_sort(F.collect_list(piece)).alias("pieces"))
    text = F.array_join(F.transform("pieces", lambda p: p["text"]), "\n")
    slots = mix_slots(spark, packing.plan).hint("merge").join(blocks, ["source_no", "block"]).join(F.broadcast(names), "source_no")
    return slots.select(F.col("slot").alias("doc_id"), text.alias("text"), F.col("pieces")[0]["lang"].alias("lang"), "source", F.length(text).cast("bigint").alias("n_chars"))


def document_shares(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document goes into a mix of all sources."""
    return words_taken(read_table(spark, folder, "documents"))
