"""Removal of long byte strings that occur more than once.

A byte goes when some ``length``-byte string that covers it also starts
anywhere else, in the same document or another. Suffixes are ranked by growing
prefixes, and only those that still share their rank go on:

1. Every window of ``length`` bytes is represented by the smallest rank among
   its ``sample``-byte strings. Equal windows agree on it, so a window whose
   representative is unique cannot repeat. That leaves one row for a run of
   windows instead of one for each byte.
2. The whole stretch under a run is ranked. If it occurs again, all its windows
   repeat.
3. Runs whose representative recurs although their stretch does not lie at the
   edges of repeats. Their windows are ranked one by one by pairs of ranks half
   a window apart, as in prefix doubling, and compared with each other and with
   one copy of each repeated stretch.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from questline.llm.byte_ranks import BASE, Ranks, window_owners
from questline.llm.stored import stored
from questline.sources.tables import read_table

LENGTH = 200
SAMPLE = 50
SEGMENT = 1 << 23  # window starts handled at once


def _bytes(text: pa.Scalar) -> np.ndarray:
    return np.frombuffer(text.as_buffer() if text.is_valid else b"", dtype=np.uint8)


def window_runs(data: np.ndarray, length: int = LENGTH, sample: int = SAMPLE) -> tuple[np.ndarray, ...]:
    """Runs of windows with the same representative: first start, number, its rank and the rank of the stretch."""
    parts = []
    for low in range(0, len(data) - length + 1, SEGMENT):
        ranks = Ranks(data[low : low + SEGMENT + length - 1])
        samples = ranks.all(sample)
        owners = window_owners(samples, length - sample + 1)
        starts = np.flatnonzero(np.r_[True, owners[1:] != owners[:-1]])
        counts = np.diff(np.r_[starts, len(owners)])
        parts.append((starts + low, counts, samples[owners[starts]], ranks.some(starts, counts + length - 1)))
    return tuple(np.concatenate(x) for x in zip(*parts)) if parts else (np.zeros(0, dtype=np.int64),) * 4


def remove_repeats(docs: DataFrame, key: str = "doc_id", text: str = "text", length: int = LENGTH, sample: int = SAMPLE) -> DataFrame:
    """``<key>, n_bytes, n_removed, n_spans, kept`` for every row of ``docs``; ``kept`` is binary.

    Rows are told apart by a hash of key and text, so keys may be null or
    repeated. Strings are judged on the texts as given, and a null text is empty. Cuts may fall inside a character, so what is kept are bytes.
    """
    half = length // 2
    rows = docs.select(F.xxhash64(F.col(key), F.col(text)).alias("doc"), F.col(key).alias("key"), F.col(text).alias("text"))
    kind = dict(rows.dtypes)["key"]

    def find_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc, text in zip(batch.column("doc"), batch.column("text")):
                start, count, owner, stretch = window_runs(_bytes(text), length, sample)
                if len(start):
                    yield pa.RecordBatch.from_arrays(
                        [pa.repeat(doc, len(start)), pa.array(start), pa.array(count), pa.array(owner.view(np.int64)), pa.array(stretch.view(np.int64))],
                        ["doc", "start", "count", "owner", "stretch"],
                    )

    runs = rows.select("doc", "text").mapInArrow(find_runs, "doc bigint, start bigint, count bigint, owner bigint, stretch bigint")  # made twice: ranking costs less than keeping a row per run
    one = F.min(F.struct("doc", "start", "count")).alias("one")
    alike = Window.partitionBy("owner")
    stretches = runs.groupBy("owner", "stretch").agg(F.count(F.lit(1)).alias("n"), one)
    owned = stretches.withColumn("all", F.sum("n").over(alike)).withColumn("least", F.min("n").over(alike))
    common = stored(owned.filter("all > 1").select("stretch", "n", "one", "least"), "repeats")
    whole = runs.join(common.filter("n > 1").select("stretch"), "stretch", "left_semi").select("doc", "start", "count")

    edges = common.filter("least = 1").select("one.doc", F.struct("one.start", "one.count", (F.col("n") == 1).alias("open")).alias("run"))
    edges = edges.groupBy("doc").agg(F.collect_list("run").alias("runs"))

    def rank_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc, text, found in zip(batch.column("doc"), batch.column("text"), batch.column("runs")):
                data = _bytes(text)
                if not found.is_valid:
                    continue
                parts = [(r["start"] + np.arange(r["count"]), np.full(r["count"], r["open"])) for r in found.as_py()]
                at, open_ = (np.concatenate(x) for x in zip(*parts))
                ranks = Ranks(data)
                first, second = (ranks.some(at + shift, np.full(len(at), size)) for shift, size in ((0, half), (half, length - half)))
                pair = (first * BASE ^ second).view(np.int64)
                yield pa.RecordBatch.from_arrays([pa.repeat(doc, len(at)), pa.array(np.where(open_, at, -1)), pa.array(pair)], ["doc", "start", "pair"])

    # joined like the last step below, so that both share one shuffle of the texts
    pairs = rows.join(edges, "doc", "left").mapInArrow(rank_pairs, "doc bigint, start bigint, pair bigint")
    same = Window.partitionBy("pair")
    single = pairs.withColumn("n", F.count(F.lit(1)).over(same)).filter("n > 1 and start >= 0").select("doc", "start", F.lit(1).cast("bigint").alias("count"))

    spans = whole.unionByName(single).groupBy("doc").agg(F.collect_list(F.struct("start", "count")).alias("spans"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, removed, pieces, kept = [], [], [], []
            for text, found in zip(batch.column("text"), batch.column("spans")):
                data = _bytes(text)
                edge = np.zeros(len(data) + 1, dtype=np.int64)
                if found.is_valid:
                    start, count = (found.values.field(c).to_numpy() for c in ("start", "count"))
                    np.add.at(edge, start, 1)
                    np.add.at(edge, start + count + length - 1, -1)
                gone = np.cumsum(edge[:-1]) > 0
                sizes.append(len(data))
                removed.append(int(gone.sum()))
                pieces.append(int((np.diff(np.r_[False, gone].astype(np.int8)) > 0).sum()))
                kept.append(data[~gone].tobytes())
            yield pa.RecordBatch.from_arrays([batch.column("key"), pa.array(sizes), pa.array(removed), pa.array(pieces), pa.array(kept, pa.binary())], ["key", "n_bytes", "n_removed", "n_spans", "kept"])

    result = rows.join(spans, "doc", "left").mapInArrow(cut, f"key {kind}, n_bytes bigint, n_removed bigint, n_spans bigint, kept binary")
    return result.withColumnRenamed("key", key)


def document_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without its repeated 200-byte strings."""
    kept = remove_repeats(read_table(spark, folder, "documents"))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
