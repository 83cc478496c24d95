"""Scoring texts with a class-based n-gram model (Brown et al.).

Every word belongs to one class; the probability of a word is that of its class
after the class before, times that of the word in its class:

* exchange clustering moves each of the ``CORE_WORDS`` commonest words to the
  class that most raises the likelihood of their bigrams, until none moves. That
  gives the classes to start from;
* then all words move, the common ones too, in sweeps over all training texts.
  A sweep counts the classes beside each word over the whole corpus before the
  word joins the class that makes them likeliest. Sweeps end when they no longer
  make the neighbours' classes more predictable;
* a fixed discount on each word's count is what its class keeps for words never
  seen, which together count as one further word.

The vocabulary grows with the corpus and is never broadcast. Documents are
dealt into chunks, which number their words, and words into buckets. A sweep
sends what each chunk counted to the buckets, and the new classes back. The
numbered texts are stored by chunk, and the words by bucket: neither moves again.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from questline.llm.stored import stored, stored_by
from questline.sources.tables import read_table

CORE_WORDS = 500
CLASSES = 32
SWEEPS = 20
LEAST_GAIN = 0.005  # share by which a sweep over all words must raise the information, or it is the last
DISCOUNT = 0.5
SMOOTHING = 0.1  # added to every class transition
CHUNK_CHARS = 24_000_000
MOST_PARTS = 20_000  # parts in which texts and words are stored; a part may hold many chunks or buckets
SLICE_WORDS = 40_000  # words whose neighbours are held as a full matrix at once
END = b"\n"  # no word holds white space
UNSEEN = 255
OTHER, EDGE = CLASSES, CLASSES + 1  # beside a word: one without a class yet, the text's edge
BESIDE = 2 * (CLASSES + 2)  # labels before a word, then labels after it


def tokens(text: str | None) -> list[bytes]:
    """Words with A-Z lower-cased, then the end token."""
    return [*(text or "").encode().lower().split(), END]


def _joined(column: pa.ChunkedArray, dtype: type) -> np.ndarray:
    """The arrays in a binary column, end to end."""
    return np.frombuffer(b"".join(column.to_pylist()), dtype=dtype)


def _packed(values: np.ndarray) -> bytes:
    """Small integers, compressed with equal bytes of all values side by side."""
    return zstandard.compress(values.astype("<i4").view(np.uint8).reshape(-1, 4).T.tobytes(), 1)


def _unpacked(data: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(zstandard.decompress(data), dtype=np.uint8).reshape(4, -1).T).view("<i4").ravel()


def _summed(rows: DataFrame, shape: tuple[int, ...]) -> np.ndarray:
    """The sum of the integer arrays in the one binary column of ``rows``."""
    size = int(np.prod(shape))

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size, dtype=np.int64)
        for batch in batches:
            for x in batch.column(0):
                total += np.frombuffer(x.as_py(), dtype=np.int64)
        cells = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(cells), pa.array(total[cells])], ["cell", "n"])

    out = np.zeros(size)
    for r in rows.mapInArrow(add, "cell bigint, n bigint").groupBy("cell").agg(F.sum("n").alias("n")).collect():
        out[r["cell"]] = r["n"]
    return out.reshape(shape)


def number_words(dealt: DataFrame, buckets: int) -> DataFrame:
    """Each document as numbers of its chunk's words, and the words themselves by bucket.

    The end is number 0; the others follow in the order of their buckets.
    """

    def number(chunk: pa.Table) -> pa.Table:
        known, codes = {END: 0}, []
        for t in chunk.column("text").to_pylist():
            found = tokens(t)
            codes.append(np.fromiter((known.setdefault(w, len(known)) for w in found), dtype=np.int32, count=len(found)))
        names = list(known)[1:]
        bucket = np.fromiter((zlib.crc32(w) % buckets for w in names), dtype=np.int64, count=len(names))
        order = np.argsort(bucket, kind="stable")
        code = np.zeros(len(known), dtype=np.int32)
        code[order + 1] = np.arange(1, len(known))
        codes = [code[c] for c in codes]
        n = np.zeros(len(known), dtype=np.int64)
        learned = [c for c, t in zip(codes, chunk.column("training").to_pylist()) if t]
        if learned:
            n += np.bincount(np.concatenate(learned), minlength=len(n))
        filled, starts = np.unique(bucket[order], return_index=True)
        parts = list(zip(starts.tolist(), [*starts[1:].tolist(), len(names)]))
        rows = len(codes)
        return pa.table({
            "chunk": pa.repeat(chunk.column("chunk")[0], rows + len(parts)),
            "bucket": pa.array([None] * rows + filled.tolist(), pa.int64()),
            "doc": pa.chunked_array([*chunk.column("doc").chunks, pa.nulls(len(parts), chunk.column("doc").type)]),
            "training": pa.chunked_array([*chunk.column("training").chunks, pa.nulls(len(parts), pa.bool_())]),
            "codes": pa.array([c.tobytes() for c in codes] + [None] * len(parts), pa.binary()),
            "words": pa.array([None] * rows + [b" ".join([names[i] for i in order[a:b]]) for a, b in parts], pa.binary()),
            "n": pa.array([None] * rows + [n[a + 1 : b + 1].tobytes() for a, b in parts], pa.binary()),
        })

    schema = f"chunk bigint, bucket bigint, doc {dict(dealt.dtypes)['doc']}, training boolean, codes binary, words binary, n binary"
    return dealt.groupBy("chunk").applyInArrow(number, schema)


def count_words(words: DataFrame) -> DataFrame:
    """For each chunk's words their ``ids`` in the bucket, commonest first, and counts ``n`` over all training texts.

    One further row a bucket, without a chunk, holds its commonest words.
    """

    def count(bucket: pa.Table) -> pa.Table:
        known: dict[bytes, int] = {}
        codes = []
        for names in bucket.column("words").to_pylist():
            found = names.split(b" ")
            codes.append(np.fromiter((known.setdefault(w, len(known)) for w in found), dtype=np.int64, count=len(found)))
        total = np.zeros(len(known), dtype=np.int64)
        for at, n in zip(codes, bucket.column("n").to_pylist()):
            total[at] += np.frombuffer(n, dtype=np.int64)
        names, counts = list(known), total.tolist()
        order = sorted(range(len(names)), key=lambda i: (-counts[i], names[i]))
        place = np.empty(len(names), dtype=np.int32)
        place[order] = np.arange(len(names))
        top = [i for i in order[:CORE_WORDS] if counts[i]]
        return pa.table({
            "chunk": pa.array([*bucket.column("chunk").to_pylist(), None], pa.int64()),
            "bucket": pa.repeat(bucket.column("bucket")[0], len(codes) + 1),
            "ids": pa.array([*[place[at].tobytes() for at in codes], None], pa.binary()),
            "n": pa.array([*[total[at].tobytes() for at in codes], total[top].tobytes()], pa.binary()),
            "words": pa.array([None] * len(codes) + [b" ".join([names[i] for i in top])], pa.binary()),
        })

    return words.groupBy("bucket").applyInArrow(count, "chunk bigint, bucket bigint, ids binary, n binary, words binary")


def commonest(counted: DataFrame) -> list[int]:
    """The buckets of the ``CORE_WORDS`` commonest words, in order; within a bucket they are its first ids."""

    def flat(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for r in batch.to_pylist():
                n = np.frombuffer(r["n"], dtype=np.int64)
                if len(n):
                    yield pa.RecordBatch.from_arrays([pa.repeat(r["bucket"], len(n)), pa.array(r["words"].split(b" "), pa.binary()), pa.array(n)], ["bucket", "word", "n"])

    tops = counted.filter("chunk is null").select("bucket", "words", "n").mapInArrow(flat, "bucket bigint, word binary, n bigint")
    return [r["bucket"] for r in tops.orderBy(F.desc("n"), "word").limit(CORE_WORDS).collect()]


def label_core(listed: DataFrame, core: dict[int, list[int]], other: int) -> DataFrame:
    """``chunk, bucket, classes``: the labels of the core words, and ``other`` for the rest."""

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for bucket, ids in zip(batch.column("bucket").to_pylist(), batch.column("ids")):
                labels = np.array([*core.get(bucket, []), other], dtype=np.uint16)
                found.append(labels[np.minimum(np.frombuffer(ids.as_py(), dtype=np.int32), len(labels) - 1)].tobytes())
            yield pa.RecordBatch.from_arrays([batch.column("chunk"), batch.column("bucket"), pa.array(found, pa.binary())], ["chunk", "bucket", "classes"])

    return listed.select("chunk", "bucket", "ids").mapInArrow(label, "chunk bigint, bucket bigint, classes binary")


def label_bigrams(docs: DataFrame, words: DataFrame, labels: int) -> np.ndarray:
    """Counts of neighbouring labels; the last two indices are words without a label and the text's edge."""

    def count(texts: pa.Table, known: pa.Table) -> pa.Table:
        of = np.r_[labels + 1, np.minimum(_joined(known.sort_by("bucket").column("classes"), np.uint16), labels)].astype(np.int64)
        at = of[_joined(texts.column("codes"), np.int32)]
        total = np.bincount(np.r_[labels + 1, at[:-1]] * (labels + 2) + at, minlength=(labels + 2) ** 2)
        return pa.table({"n": pa.array([total.tobytes()], pa.binary())})

    cells = docs.groupBy("chunk").cogroup(words.groupBy("chunk")).applyInArrow(count, "n binary")
    return _summed(cells, (labels + 2, labels + 2))


def _entropy(x: np.ndarray) -> np.ndarray:
    return x * np.log(np.maximum(x, 1e-300))


def exchange(bigrams: np.ndarray, classes: int = CLASSES, sweeps: int = SWEEPS) -> np.ndarray:
    """Classes of the core words; other words and the edge keep the last two classes."""
    m = len(bigrams) - 2
    of = np.r_[np.arange(m) % classes, classes, classes + 1]
    member = np.eye(classes + 2)[of]
    between = member.T @ bigrams @ member
    places = np.arange(classes)
    for _ in range(sweeps):
        moved = 0
        for w in range(m):
            own, itself = of[w], bigrams[w, w]
            before, after = bigrams[:, w] @ member, bigrams[w] @ member
            before[own] -= itself
            after[own] -= itself
            between[:, own] -= before
            between[own] -= after
            between[own, own] -= itself
            gain = (_entropy(between + before[:, None]) - _entropy(between)).sum(axis=0) + (_entropy(between + after) - _entropy(between)).sum(axis=1)
            old = between[places, places]
            gain = gain[:classes] - _entropy(old + before[:classes]) - _entropy(old + after[:classes]) + _entropy(old)
            gain += _entropy(old + before[:classes] + after[:classes] + itself)
            rows, columns = between.sum(axis=1)[:classes] + before[:classes], between.sum(axis=0)[:classes] + after[:classes]
            gain -= _entropy(rows + after.sum() + itself) - _entropy(rows) + _entropy(columns + before.sum() + itself) - _entropy(columns)
            new = int(gain.argmax()) if gain.max() > gain[own] + 1e-6 else own
            between[:, new] += before
            between[new] += after
            between[new, new] += itself
            member[w, own], member[w, new], of[w] = 0, 1, new
            moved += new != own
        if not moved:
            break
    return of


def neighbour_classes(docs: DataFrame, words: DataFrame) -> DataFrame:
    """How often each label stands before and after each word, by chunk and bucket.

    ``steps`` lead from one place to the next in a matrix of the row's words by
    ``BESIDE``; ``times`` are the counts there.
    """

    def count(texts: pa.Table, known: pa.Table) -> pa.Table:
        known = known.sort_by("bucket")
        classes = _joined(known.column("classes"), np.uint16)
        starts = np.cumsum([1, *[len(c) // 2 for c in known.column("classes").to_pylist()]])
        codes = _joined(texts.column("codes"), np.int32)
        label = np.r_[EDGE, np.minimum(classes, OTHER)].astype(np.int32)[codes]
        at = np.flatnonzero(codes)  # every text ends with 0
        row = codes[at] * np.int32(BESIDE)  # a chunk has far fewer words than would overflow
        cells, times = np.unique(np.concatenate([row + np.r_[np.int32(EDGE), label][at], row + np.int32(BESIDE // 2) + label[at + 1]]), return_counts=True)
        cut = np.searchsorted(cells, starts * BESIDE)
        parts = list(zip(starts.tolist(), cut[:-1].tolist(), cut[1:].tolist()))
        return known.select(["chunk", "bucket"]).append_column(
            "steps", pa.array([_packed(np.diff(cells[a:b], prepend=s * BESIDE)) for s, a, b in parts], pa.binary())
        ).append_column("times", pa.array([_packed(times[a:b]) for _, a, b in parts], pa.binary()))

    schema = "chunk bigint, bucket bigint, steps binary, times binary"
    return docs.groupBy("chunk").cogroup(words.groupBy("chunk")).applyInArrow(count, schema)


def choose_classes(listed: DataFrame, counted: DataFrame, between: np.ndarray) -> DataFrame:
    """Each word's likeliest class by its neighbours in all texts.

    Words whose neighbours all lack a class are spread over the classes, so that
    the next sweep can tell them apart.

    ``between`` counts neighbouring labels. One further row a bucket, without a
    chunk, has the tokens and then the words of each new class in ``totals``.
    """
    fit = np.stack([between[:, :CLASSES], between[:CLASSES].T]) + SMOOTHING
    fit = np.log(fit / fit.sum(axis=1, keepdims=True)).reshape(BESIDE, CLASSES)

    def choose(words: pa.Table, beside: pa.Table) -> pa.Table:
        words, beside = words.sort_by("chunk"), beside.sort_by("chunk")
        ids = [np.frombuffer(x, dtype=np.int32) for x in words.column("ids").to_pylist()]
        keys = []
        for own, x in zip(ids, beside.column("steps").to_pylist()):
            word, label = np.divmod(np.cumsum(_unpacked(x)), BESIDE)
            keys.append(own[word].astype(np.int64) * BESIDE + label)
        key, times = np.concatenate(keys), np.concatenate([_unpacked(x) for x in beside.column("times").to_pylist()])
        size = 1 + max(int(x.max()) for x in ids)
        classes, totals = np.full(size, UNSEEN, dtype=np.uint16), np.zeros((2, CLASSES))
        for low in range(0, size, SLICE_WORDS):
            high = min(size, low + SLICE_WORDS)
            part = (key >= low * BESIDE) & (key < high * BESIDE)
            seen = np.bincount(key[part] - low * BESIDE, weights=times[part], minlength=(high - low) * BESIDE).reshape(-1, BESIDE)
            n = seen[:, : BESIDE // 2].sum(axis=1)
            told = n + seen[:, BESIDE // 2 :].sum(axis=1) > seen[:, OTHER] + seen[:, BESIDE // 2 + OTHER]
            best = np.where(told, (seen @ fit).argmax(axis=1), np.arange(low, high) % CLASSES)
            classes[low:high] = np.where(n > 0, best, UNSEEN)
            member = np.eye(CLASSES)[best]
            totals += [n @ member, (n > 0) @ member]
        return pa.table({
            "chunk": pa.array([*words.column("chunk").to_pylist(), None], pa.int64()),
            "bucket": pa.repeat(words.column("bucket")[0], len(ids) + 1),
            "classes": pa.array([*[classes[x].tobytes() for x in ids], None], pa.binary()),
            "totals": pa.array([None] * len(ids) + [totals.round().astype(np.int64).tobytes()], pa.binary()),
        })

    return listed.select("chunk", "bucket", "ids").groupBy("bucket").cogroup(counted.groupBy("bucket")).applyInArrow(choose, "chunk bigint, bucket bigint, classes binary, totals binary")


def _information(between: np.ndarray) -> float:
    """What the class of a word tells about that of the next, in nats a word."""
    total = between.sum()
    told = _entropy(between).sum() - _entropy(between.sum(axis=0)).sum() - _entropy(between.sum(axis=1)).sum() + _entropy(total)
    return float(told / max(1, total))


def word_classes(docs: DataFrame, counted: DataFrame) -> tuple[DataFrame, np.ndarray, np.ndarray]:
    """The words of each chunk with their classes, and the tokens and the words of each class."""
    listed = counted.filter("chunk is not null").select("chunk", "bucket", "ids", "n")
    buckets = commonest(counted)
    places: dict[int, list[int]] = {}
    for i, b in enumerate(buckets):
        places.setdefault(b, []).append(i)
    bigrams = label_bigrams(docs, label_core(listed, places, len(buckets)), len(buckets))
    of = exchange(bigrams)
    words = label_core(listed, {b: of[at].tolist() for b, at in places.items()}, OTHER)
    member = np.eye(CLASSES + 2)[of]
    between, best = member.T @ bigrams @ member, -1.0
    for _ in range(SWEEPS):
        found = stored(choose_classes(listed, neighbour_classes(docs, words), between), "word-classes")
        moved = found.filter("chunk is not null").select("chunk", "bucket", "classes")
        between = label_bigrams(docs, moved, CLASSES)
        before, now = best, _information(between)
        if now > before:
            words, kept, best = moved, found, now
        if before >= 0 and now <= before * (1 + LEAST_GAIN):
            break
    sizes, kinds = _summed(kept.filter("chunk is null").select("totals"), (2, CLASSES))
    return listed.select("chunk", "bucket", "n").hint("merge").join(words, ["chunk", "bucket"]), sizes, kinds


def score_texts(docs: DataFrame, training: Column, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Log10 probabilities of every text under a class model and under single word counts.

    Learns from the rows where ``training`` is true. Returns ``<key>, held_out,
    n_tokens, n_known, train_tokens, base_score, score``. A null text is empty:
    its one token is the end.
    """
    rows = docs.select(F.col(key).alias("doc"), F.coalesce(training, F.lit(False)).alias("training"), F.col(text).alias("text"))
    chars, ends = rows.agg(F.coalesce(F.sum(F.length("text")), F.lit(0)), F.count_if("training")).first()
    chunks = 1 + chars // CHUNK_CHARS
    dealt = rows.withColumn("chunk", F.pmod(F.xxhash64("doc"), F.lit(chunks)))
    numbered = stored_by(number_words(dealt, chunks), "chunk", min(chunks, MOST_PARTS), "word-numbers")
    texts = numbered.filter("bucket is null").select("chunk", "doc", "training", "codes")
    counted = stored_by(count_words(numbered.filter("bucket is not null").select("chunk", "bucket", "words", "n")), "bucket", min(chunks, MOST_PARTS), "word-counts")
    words, sizes, kinds = word_classes(texts.filter("training").select("chunk", "codes"), counted)
    total, distinct = int(sizes.sum()) + ends, int(kinds.sum()) + (ends > 0)
    sizes, kinds = np.maximum(np.r_[sizes, ends], 1), np.r_[kinds, 0]  # the end token is never unseen

    def encode(chunk: pa.Table, known: pa.Table) -> pa.Table:
        known = known.sort_by("bucket")
        n, kind = np.r_[ends, _joined(known.column("n"), np.int64)], np.r_[np.uint16(CLASSES), _joined(known.column("classes"), np.uint16)]
        seen, place = n > 0, np.minimum(kind, CLASSES)
        kind = np.where(seen, kind, UNSEEN).astype(np.uint8)
        alone = np.log10((n + 0.5) / (total + 0.5 * (distinct + 1)))
        inside = np.where(seen, np.log10(np.maximum(n - np.where(place == CLASSES, 0, DISCOUNT), DISCOUNT) / sizes[place]), 0.0)
        out: dict[str, list] = {"n_tokens": [], "n_known": [], "base_score": [], "words": [], "classes": []}
        for codes in chunk.column("codes").to_pylist():
            at = np.frombuffer(codes, dtype=np.int32)
            for name, value in (("n_tokens", len(at)), ("n_known", int(seen[at].sum())), ("base_score", alone[at].sum()), ("words", inside[at].sum()), ("classes", kind[at].tobytes())):
                out[name].append(value)
        return pa.table({"doc": chunk.column("doc"), "training": chunk.column("training"), **out})

    schema = f"doc {dict(rows.dtypes)['doc']}, training boolean, n_tokens bigint, n_known bigint, base_score double, words double, classes binary"
    encoded = texts.groupBy("chunk").cogroup(words.select("chunk", "bucket", "n", "classes").groupBy("chunk")).applyInArrow(encode, schema)
    encoded = stored(encoded, "word-sequences")

    step = _transitions(encoded.filter("training").select("classes"))
    unseen = np.log10(np.maximum(step @ (DISCOUNT * kinds / sizes), 1e-12))
    after = np.concatenate([np.log10(step), unseen[:, None]], axis=1)

    @F.arrow_udf("double")
    def follow(classes: pa.Array) -> pa.Array:
        return pa.array([_path(np.frombuffer(c.as_py(), dtype=np.uint8), after) for c in classes], pa.float64())

    return encoded.select(
        F.col("doc").alias(key), (~F.col("training")).alias("held_out"), "n_tokens", "n_known",
        F.lit(total).cast("bigint").alias("train_tokens"), "base_score", (F.col("words") + follow("classes")).alias("score"),
    )


def _contexts(classes: np.ndarray) -> np.ndarray:
    """For each token the class of the last known word before it; the end's class at the start."""
    last = np.maximum.accumulate(np.where(classes != UNSEEN, np.arange(1, len(classes) + 1), 0))
    return np.r_[np.uint8(CLASSES), classes][np.r_[0, last[:-1]]]


def _path(classes: np.ndarray, after: np.ndarray) -> float:
    return float(after[_contexts(classes), np.minimum(classes, CLASSES + 1)].sum())


def _transitions(sequences: DataFrame) -> np.ndarray:
    """Smoothed probabilities of each class after each class, from all training texts."""
    k = CLASSES + 1

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(k * k, dtype=np.int64)
        for batch in batches:
            for c in batch.column("classes"):
                classes = np.frombuffer(c.as_py(), dtype=np.uint8).astype(np.int64)
                total += np.bincount(np.r_[CLASSES, classes[:-1]] * k + classes, minlength=k * k)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(k * k)), pa.array(total)], ["cell", "n"])

    matrix = np.full(k * k, SMOOTHING)
    for r in sequences.mapInArrow(count, "cell bigint, n bigint").groupBy("cell").agg(F.sum("n").alias("n")).collect():
        matrix[r["cell"]] += r["n"]
    matrix = matrix.reshape(k, k)
    return matrix / matrix.sum(axis=1, keepdims=True)


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score all documents with a model learned from four fifths of them."""
    docs = read_table(spark, folder, "documents")
    return score_texts(docs, F.crc32(F.col("doc_id").cast("string")) % 5 != 1)
