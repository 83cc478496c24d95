"""Token-id files: one zstandard frame per document, with a trailing seek table.

A file holds, in ascending order of document id,

1. one independent zstandard frame per document with its token ids as
   little-endian unsigned 32-bit integers,
2. a skippable frame with the document ids (signed 64-bit integers),
3. a skippable frame with the seek table of zstandard's seekable format: for
   every document frame its compressed size, its plain size and the low 32
   bits of the XXH64 of its contents, then the number of frames, a flag byte
   and a magic number.

A reader takes the seek table from the end of the file and decompresses only
the documents it wants; other zstandard tools read the file as one stream.
"""

from __future__ import annotations

import os
import struct
import uuid
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from questline.session import fresh_folder
from questline.sources.tables import read_table

END_ID = 1
IDS_MAGIC, SEEK_MAGIC, FOOTER_MAGIC = 0x184D2A50, 0x184D2A5E, 0x8F92EAB1
HAS_CHECKSUMS = 0x80
ENTRY = np.dtype([("packed", "<u4"), ("plain", "<u4"), ("checksum", "<u4")])
FILE_BYTES = 512 << 20
NO_ID = -(1 << 63)  # stands for a null document id, which sorts first
KNOWN_WORDS = 500_000


class WordEncoder:
    """Token ids of texts as bytes, tokenizing every distinct word once.

    Only for tokenizers that never join a token across ASCII white space.
    Texts are lower-cased (A-Z) before the lookup, as such a tokenizer does
    itself; a text that may hold a special token goes to the tokenizer whole.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(path)
        special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.marker = os.path.commonprefix(special).encode() if special else None
        self.known: dict[bytes, bytes] = {}

    def ids(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, dtype="<u4").tobytes()

    def _word(self, word: bytes) -> bytes:
        """A word of letters with a full stop or comma behind is split, so that both parts are looked up."""
        text = word.decode()
        if len(text) > 1 and text[-1] in ".," and text[:-1].isalpha():
            return self.encode(word[:-1]) + self.encode(word[-1:])
        return self.ids(text)

    def encode(self, data: bytes) -> bytes:
        if self.marker and self.marker in data or self.marker == b"":
            return self.ids(data.decode())
        words = data.lower().split()
        known = self.known
        try:
            return b"".join([known[w] for w in words])
        except KeyError:
            for w in words:
                if w not in known:
                    known[w] = self._word(w)
            return b"".join([known[w] for w in words])

    def forget(self) -> None:
        """Bound the memory of a long-lived worker."""
        if len(self.known) > KNOWN_WORDS:
            self.known.clear()


_encoders: dict[str, WordEncoder] = {}


def encoder(path: str) -> WordEncoder:
    """The worker's encoder, which later tasks find filled."""
    if path not in _encoders:
        _encoders[path] = WordEncoder(path)
    return _encoders[path]


class FrameWriter:
    """Writes one file; ``add`` takes the documents in ascending order of id."""

    def __init__(self, sink):
        self.sink = sink
        self.compressor = zstandard.ZstdCompressor(level=3)
        self.ids: list[int] = []
        self.entries: list[tuple[int, int, int]] = []
        self.size = 0

    def add(self, doc_id: int, data: bytes) -> None:
        frame = self.compressor.compress(data)
        self.sink.write(frame)
        self.ids.append(doc_id)
        self.entries.append((len(frame), len(data), xxhash.xxh64_intdigest(data) & 0xFFFFFFFF))
        self.size += len(frame)

    def close(self) -> None:
        ids = np.array(self.ids, dtype="<i8").tobytes()
        table = np.array(self.entries, dtype=ENTRY).tobytes() + struct.pack("<IBI", len(self.ids), HAS_CHECKSUMS, FOOTER_MAGIC)
        for magic, data in ((IDS_MAGIC, ids), (SEEK_MAGIC, table)):
            self.sink.write(struct.pack("<II", magic, len(data)) + data)
        self.sink.close()


class FrameReader:
    """Reads documents of one file by their position."""

    def __init__(self, source):
        self.source = source
        end = source.size()
        count, flags, magic = struct.unpack("<IBI", self._at(end - 9, 9))
        if magic != FOOTER_MAGIC or not flags & HAS_CHECKSUMS:
            raise ValueError("not a token file with a seek table and checksums")
        table = end - 9 - count * ENTRY.itemsize
        self.entries = np.frombuffer(self._at(table, count * ENTRY.itemsize), dtype=ENTRY)
        self.ids = np.frombuffer(self._at(table - 8 - 8 * count, 8 * count), dtype="<i8")
        self.offsets = np.cumsum(self.entries["packed"], dtype=np.int64) - self.entries["packed"]
        self.decompressor = zstandard.ZstdDecompressor()

    def _at(self, start: int, size: int) -> bytes:
        self.source.seek(int(start))
        return self.source.read(int(size))

    def read(self, position: int) -> bytes:
        entry = self.entries[position]
        data = self.decompressor.decompress(self._at(self.offsets[position], entry["packed"]))
        if len(data) != entry["plain"] or xxhash.xxh64_intdigest(data) & 0xFFFFFFFF != entry["checksum"]:
            raise ValueError(f"document {self.ids[position]} fails its checksum")
        return data


def write_token_files(docs: DataFrame, folder: str, tokenizer: str, key: str = "doc_id", text: str = "text", end_id: int = END_ID) -> None:
    """Tokenize every text and write the ids in ascending order of ``key``.

    ``folder`` is any path or URI that all executors reach. The files go to
    ``folder/files`` and their list to ``folder/manifest``, which names only the
    files of tasks that succeeded, so repeated attempts do no harm. A null text
    has the end id only; a null key sorts first.
    """
    target = folder if "://" in folder else "file://" + os.path.abspath(folder)

    def write(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, end = encoder(tokenizer), struct.pack("<I", end_id)
        store, path = fs.FileSystem.from_uri(target + "/files")
        store.create_dir(path, recursive=True)
        writer = name = None
        tokens = 0

        def finish() -> pa.RecordBatch:
            writer.close()
            return pa.RecordBatch.from_pydict({"file": [name], "part": [part], "first": [writer.ids[0]], "docs": [len(writer.ids)], "tokens": [tokens]})

        for batch in batches:
            for part, doc_id, value in zip(*(batch.column(c) for c in ("part", "doc", "text"))):
                part = part.as_py()
                if writer is None:
                    name, tokens = f"{part:06d}-{uuid.uuid4().hex}.zst", 0
                    writer = FrameWriter(store.open_output_stream(f"{path}/{name}", compression=None))
                data = (words.encode(value.as_buffer().to_pybytes()) if value.is_valid else b"") + end
                writer.add(doc_id.as_py() if doc_id.is_valid else NO_ID, data)
                tokens += len(data) // 4
                if writer.size >= FILE_BYTES:
                    yield finish()
                    writer = None
            words.forget()
        if writer is not None:
            yield finish()

    rows = docs.select(F.col(key).cast("bigint").alias("doc"), F.col(text).alias("text"))
    ordered = rows.repartitionByRange("doc").sortWithinPartitions("doc", "text").withColumn("part", F.spark_partition_id())
    written = ordered.mapInArrow(write, "file string, part bigint, first bigint, docs bigint, tokens bigint")
    written.write.parquet(f"{folder}/manifest")


def read_token_files(spark: SparkSession, folder: str, wanted: list[int] | None = None) -> DataFrame:
    """``doc_id, start, n_tokens, ids``: documents with their ids and the number of ids before them.

    ``wanted`` names the documents to read; others are not decompressed.
    """
    source = folder if "://" in folder else "file://" + os.path.abspath(folder)
    manifest = spark.read.parquet(f"{folder}/manifest")
    before = Window.orderBy("part", "first", "file").rowsBetween(Window.unboundedPreceding, -1)  # a row per file
    files = manifest.select("file", F.coalesce(F.sum("tokens").over(before), F.lit(0)).alias("start"))
    keep = None if wanted is None else np.array(wanted, dtype=np.int64)

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        _encoders.clear()  # a worker that has turned to reading has no more use for its words
        store, path = fs.FileSystem.from_uri(source + "/files")
        for batch in batches:
            for file, start in zip(batch.column("file").to_pylist(), batch.column("start").to_pylist()):
                with store.open_input_file(f"{path}/{file}") as opened:
                    reader = FrameReader(opened)
                    sizes = reader.entries["plain"].astype(np.int64) // 4
                    starts = start + np.cumsum(sizes) - sizes
                    chosen = np.arange(len(sizes)) if keep is None else np.flatnonzero(np.isin(reader.ids, keep))
                    for some in np.array_split(chosen, max(1, -(-len(chosen) // 1000))):
                        ids = reader.ids[some]
                        yield pa.RecordBatch.from_arrays(
                            [
                                pa.array(ids, mask=ids == NO_ID), pa.array(starts[some]), pa.array(sizes[some]),
                                pa.array([reader.read(i) for i in some], pa.binary()),
                            ],
                            ["doc_id", "start", "n_tokens", "ids"],
                        )

    dealt = files.repartition(max(1, manifest.count()), "file")
    return dealt.mapInArrow(read, "doc_id bigint, start bigint, n_tokens bigint, ids binary")


def token_digests(docs: DataFrame, folder: str, tokenizer: str) -> DataFrame:
    """Write ``docs`` as token files in ``folder`` and return what the files hold: sizes, places and checksums."""
    write_token_files(docs, folder, tokenizer)
    read = read_token_files(docs.sparkSession, folder)
    return read.select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def tokenizer_path(name: str = "word_bpe_49k.json") -> str:
    """A vocabulary file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def document_tokens(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """Encode all documents into token files and report each one as read back."""
    return token_digests(read_table(spark, folder, "documents"), fresh_folder(spark, "tokens"), tokenizer or tokenizer_path())
