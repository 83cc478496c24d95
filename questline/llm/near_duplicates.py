"""Near-duplicate documents by SimHash, with a Golay code as the fuzzy index.

Each document gets a 64-bit fingerprint; two documents are linked when their
fingerprints differ in at most three bits. To find such pairs without
comparing all, 23-bit segments of a fingerprint are decoded with the binary
Golay code. The code is perfect: every 23-bit word lies within three bits of
exactly one codeword. A word three bits away also gets the five codewords four
bits away, and then any two words at most two bits apart share a codeword.

Fingerprint = A (23 bits) + B (23) + C (18). The keys cover every way of
placing three errors:

* C without errors: A or B has at most one, so the codewords of A with C, and
  those of B with C;
* A or B without errors: the other has at most two unless C has none, so the
  exact segment with the codewords of the other;
* one error in each: codewords of A, one half of B and one half of C.

Equal fingerprints are collapsed first. Within a key only links that connect
something new are emitted, and large keys are split into tiles that different
tasks compare, so a group of copies never gives all its pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from questline.llm.components import connected_components
from questline.sources.tables import read_table

SHINGLE_WORDS = 3
MAX_BITS = 3
GOLAY = 0b110001110101  # x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1, a generator of the [23, 12] code
TILE = 2048
BIT_COLUMNS = 1 << 15  # shingles whose bits are counted at once


def simhash(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """Bits set in more than half of the XXH64 hashes (seed 42) of the text's word shingles.

    A-Z are lower-cased and words are runs without ASCII white space. Fewer
    words than a shingle are hashed as one; a text without words gives zero.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    k = min(shingle_words, len(words))
    stops = ends[k - 1 :].tolist()
    starts = [0] + (ends[: len(stops) - 1] + 1).tolist()
    digest = xxhash.xxh64_digest
    counts = np.zeros(64, dtype=np.int64)
    for i in range(0, len(stops), BIT_COLUMNS):
        raw = b"".join([digest(joined[a:b], 42) for a, b in zip(starts[i : i + BIT_COLUMNS], stops[i : i + BIT_COLUMNS])])
        counts += np.unpackbits(np.frombuffer(raw, dtype=np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * counts > len(stops)).tobytes(), "big")


def fingerprint(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """The SimHash of each text as a signed 64-bit integer; a null text counts as empty."""

    @F.arrow_udf("bigint")
    def hashed(texts: pa.Array) -> pa.Array:
        values = np.fromiter((simhash(t.as_py(), shingle_words) for t in texts), dtype=np.uint64, count=len(texts))
        return pa.array(values.view(np.int64))

    return hashed.asNondeterministic()(text)


def syndromes(words: np.ndarray) -> np.ndarray:
    """Remainders of 23-bit words modulo the generator polynomial."""
    rest = words.astype(np.int64)
    for bit in range(22, 10, -1):
        rest = np.where(rest >> bit & 1 == 1, rest ^ (GOLAY << (bit - 11)), rest)
    return rest


@lru_cache(maxsize=1)
def _errors() -> tuple[np.ndarray, np.ndarray]:
    """By syndrome: the error of at most three bits, and the five errors of four bits (0 where the first is shorter)."""
    patterns = {n: np.array([sum(1 << b for b in c) for c in combinations(range(23), n)], dtype=np.int64) for n in range(5)}
    near = np.zeros(2048, dtype=np.int64)
    for n in range(4):
        near[syndromes(patterns[n])] = patterns[n]
    far = np.zeros((2048, 5), dtype=np.int64)
    four = syndromes(patterns[4])
    order = np.argsort(four, kind="stable")
    far[np.unique(four)] = patterns[4][order].reshape(-1, 5)
    return near, far


def codewords(words: np.ndarray) -> np.ndarray:
    """Six columns of 12-bit codeword indices for each 23-bit word; -1 where it has only one."""
    near, far = _errors()
    s = syndromes(words)
    found = np.concatenate([near[s][:, None], far[s]], axis=1)
    indices = (words.astype(np.int64)[:, None] ^ found) >> 11  # any 12 neighbouring bits tell codewords apart
    return np.where(np.concatenate([np.ones((len(s), 1), dtype=bool), far[s] > 0], axis=1), indices, -1)


def search_keys(fingerprints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Keys of which any two fingerprints at most three bits apart share one, and the row of each key."""
    f = fingerprints.astype(np.uint64)
    low = lambda x, bits: (x & np.uint64((1 << bits) - 1)).astype(np.int64)
    a, b, c = low(f >> np.uint64(41), 23), low(f >> np.uint64(18), 23), low(f, 18)
    code_a, code_b = codewords(a), codewords(b)
    exact = [(code_a, c), (code_b, c), (code_b, a), (code_a, b)]
    exact += [(code_a, half_b << 9 | half_c) for half_b in (b >> 11, b & 2047) for half_c in (c >> 9, c & 511)]
    keys, rows = [], []
    for family, (code, rest) in enumerate(exact):
        row, column = np.nonzero(code >= 0)
        keys.append(np.int64(family) << 40 | code[row, column] << 24 | rest[row])
        rows.append(row)
    return np.concatenate(keys), np.concatenate(rows)


def spanning_links(values: np.ndarray, max_bits: int = MAX_BITS) -> list[tuple[int, int]]:
    """Links between positions of ``values`` that join all that are reachable in steps of ``max_bits`` bits."""
    links = []
    waiting = np.arange(len(values))
    while len(waiting):
        queue, waiting = [int(waiting[0])], waiting[1:]
        while queue and len(waiting):
            at = queue.pop()
            close = np.bitwise_count(values[waiting] ^ values[at]) <= max_bits
            if close.any():
                new = waiting[close].tolist()
                links += [(at, x) for x in new]
                queue += new
                waiting = waiting[~close]
    return links


def _keys_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        values = batch.column("fp").to_numpy(zero_copy_only=False)
        for i in range(0, len(values), 4096):
            keys, rows = search_keys(values[i : i + 4096].view(np.uint64))
            rows = pa.array(rows + i)
            yield pa.RecordBatch.from_arrays(
                [pa.array(keys), batch.column("fp").take(rows), batch.column("node").take(rows)], ["key", "fp", "node"]
            )


def _link_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links within each run of equal (key, tile); the rows arrive sorted by them."""
    held = None

    def links(part: pa.Table) -> pa.RecordBatch:
        key, tile, node = (part.column(c).to_numpy() for c in ("key", "tile", "node"))
        fp = part.column("fp").to_numpy().view(np.uint64)
        bounds = np.flatnonzero(np.r_[True, (key[1:] != key[:-1]) | (tile[1:] != tile[:-1]), True])
        found = [(i + a, j + a) for a, b in zip(bounds[:-1], bounds[1:]) for i, j in spanning_links(fp[a:b])]
        pairs = np.array(found, dtype=np.int64).reshape(-1, 2)
        return pa.RecordBatch.from_arrays([pa.array(node[pairs[:, 0]]), pa.array(node[pairs[:, 1]])], ["a", "b"])

    for batch in batches:
        table = pa.Table.from_batches([batch])
        held = pa.concat_tables([held, table]) if held is not None else table
        key, tile = held.column("key").to_numpy(), held.column("tile").to_numpy()
        last = np.flatnonzero((key != key[-1]) | (tile != tile[-1])) if len(key) else []
        if len(last):
            yield links(held.slice(0, int(last[-1]) + 1))
            held = held.slice(int(last[-1]) + 1)
    if held is not None and held.num_rows:
        yield links(held)


def fingerprint_links(nodes: DataFrame) -> DataFrame:
    """``a, b``: links that connect all ``node`` values whose ``fp`` are at most three bits apart, step by step.

    ``nodes`` has one row per distinct fingerprint. A key with two members is
    checked as it is counted. Keys with more members are compared in tiles of
    ``TILE`` fingerprints; keys with equal member sets are compared once.
    """
    keys = nodes.select("fp", "node").mapInArrow(_keys_of, "key bigint, fp bigint, node bigint")
    member = F.struct("fp", "node")
    counted = keys.groupBy("key").agg(
        F.count(F.lit(1)).alias("n"), F.min(member).alias("x"), F.max(member).alias("y"), F.bit_xor(F.xxhash64("fp")).alias("members")
    ).filter("n > 1").checkpoint()
    close = F.bit_count(F.col("x.fp").bitwiseXOR(F.col("y.fp"))) <= MAX_BITS
    pairs = counted.filter((F.col("n") == 2) & close).select(F.col("x.node").alias("a"), F.col("y.node").alias("b"))
    large = counted.filter("n > 2").groupBy("n", "members").agg(F.min("key").alias("key")).select("key", "n")
    side = F.ceil(F.col("n") / TILE).cast("int")
    block = F.pmod(F.xxhash64("fp"), F.col("side")).cast("int")
    tiles = (
        keys.join(large, "key").withColumn("side", side).withColumn("block", block)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("side") - 1)))
        .select("key", (F.least("block", "other") * F.col("side") + F.greatest("block", "other")).alias("tile"), "fp", "node")
    )
    dealt = tiles.repartition("key", "tile").sortWithinPartitions("key", "tile")
    return pairs.unionByName(dealt.mapInArrow(_link_tiles, "a bigint, b bigint")).distinct()


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``<key>, fingerprint, component_id`` for every row of ``docs``.

    ``component_id`` is the smallest key that can be reached over links of at
    most three bits. Texts without words all have fingerprint zero. Rows with a
    null key get a component only through rows that have one.
    """
    prints = docs.select(F.col(key).cast("bigint").alias("doc"), fingerprint(F.col(text)).alias("fp")).checkpoint()
    nodes = prints.groupBy("fp").agg(F.min("doc").alias("node")).filter("node is not null").checkpoint()
    groups = connected_components(fingerprint_links(nodes), "a", "b")
    labelled = nodes.join(groups, "node", "left").select("fp", F.coalesce("component", "node").alias("component_id"))
    digits = F.lpad(F.lower(F.hex("fp")), 16, "0")
    return prints.join(labelled, "fp", "left").select(F.col("doc").alias(key), digits.alias("fingerprint"), "component_id")


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group all documents with their near copies."""
    return near_duplicates(read_table(spark, folder, "documents"))
