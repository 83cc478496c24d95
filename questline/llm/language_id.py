"""Language identification by compression.

A text is compressed once per language, each time with a dictionary of raw
text in that language. The dictionary that shares most strings with the text
gives the smallest frame, and its language is the prediction. When the two
smallest frames are nearly as long as each other the text is rejected: it is in
none of the languages. Chance alone makes frames differ, by about the square
root of their length, so the lead is measured against that.

Before compression a text is lower-cased and each of its words is kept once,
so that shouting and endless repetition do not hide the language.

The dictionaries are the only thing learned: the commonest words of a bounded
sample of labelled rows (``sample_docs`` documents a language, ``doc_chars``
characters of each, ``profile_bytes`` a dictionary). Predictions read whole
texts.
"""

from __future__ import annotations

from collections import Counter
from functools import lru_cache

import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from questline.sources.tables import read_table

UNKNOWN = "und"
SAMPLE_DOCS = 300
DOC_CHARS = 4_000
PROFILE_BYTES = 16_000
LEVEL = 6
MIN_LEAD = 0.6  # bytes over the square root of the frame: above most texts of a language left out, below those of learned ones


def fit_profiles(labelled: DataFrame, key: str = "doc_id", text: str = "text", lang: str = "lang",
                 sample_docs: int = SAMPLE_DOCS, doc_chars: int = DOC_CHARS,
                 profile_bytes: int = PROFILE_BYTES) -> dict[str, bytes]:
    """One dictionary of raw text per language label, its commonest words last.

    The sample is the rows with the smallest hashes; a threshold on the hash,
    from the row counts, keeps it small before any row is sorted. Rows without
    a text, a letter or a label teach nothing.
    """
    rows = labelled.select(F.col(key).alias("key"), F.col(text).alias("text"), F.col(lang).alias("lang"))
    rows = rows.filter(F.col("lang").isNotNull() & F.col("text").isNotNull())
    counts = {r["lang"]: r["count"] for r in rows.groupBy("lang").count().collect()}
    if not counts:
        return {}
    share = F.create_map(*[F.lit(x) for k, n in counts.items() for x in (k, min(1.0, 3.0 * sample_docs / n))])
    place = F.pmod(F.xxhash64("key"), F.lit(1 << 40)) / float(1 << 40)
    near = rows.withColumn("place", place).filter(F.col("place") <= share[F.col("lang")])
    near = near.filter(F.col("text").rlike(r"\p{L}")).select("lang", "place", F.substring("text", 1, doc_chars).alias("text"))
    order = Window.partitionBy("lang").orderBy("place", "text")
    sample = near.withColumn("n", F.row_number().over(order)).filter(F.col("n") <= sample_docs)
    words: dict[str, Counter[str]] = {}
    for r in sample.select("lang", "text").collect():
        words.setdefault(r["lang"], Counter()).update(r["text"].lower().split())
    profiles = {}
    for k in sorted(words, key=lambda x: (-counts[x], x)):  # a tie goes to the commoner language
        common = [w for w, _ in sorted(words[k].items(), key=lambda x: (-x[1], x[0]))]
        raw = b""
        for w in common:
            if len(raw) >= profile_bytes:
                break
            raw = w.encode() + b" " + raw
        profiles[k] = raw
    return profiles


@lru_cache(maxsize=4)
def _compressors(profiles: tuple[tuple[str, bytes], ...]) -> list[zstandard.ZstdCompressor]:
    made = []
    for _, raw in profiles:
        data = zstandard.ZstdCompressionDict(raw, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        data.precompute_compress(level=LEVEL)
        made.append(zstandard.ZstdCompressor(dict_data=data, write_content_size=False, write_dict_id=False))
    return made


def classify(text: str, profiles: tuple[tuple[str, bytes], ...]) -> tuple[str, float, float]:
    """The language whose dictionary compresses ``text`` best, by what share it beats the next, and by how much more than chance."""
    words = dict.fromkeys(text.lower().split())
    data = " ".join(words).encode() + b" "
    coders = _compressors(profiles)
    sizes = [len(c.compress(data)) for c in coders]
    if len(sizes) > 1 and sizes.count(min(sizes)) > 1:  # a frame is whole bytes, so short texts tie: weigh word by word
        parts = [w.encode() + b" " for w in words]
        sizes = [sum(len(c.compress(p)) for p in parts) for c in coders]
    best = min(range(len(sizes)), key=sizes.__getitem__)
    rest = min((s for i, s in enumerate(sizes) if i != best), default=2 * sizes[best])
    return profiles[best][0], (rest - sizes[best]) / rest, (rest - sizes[best]) / rest**0.5


def identify(text: Column, profiles: dict[str, bytes], min_lead: float = MIN_LEAD) -> Column:
    """``struct<lang, score, accepted>`` for each text.

    ``score`` (0 to 1) is the share by which the best frame is smaller than the
    next; ``accepted`` texts lead by ``min_lead`` times the square root of the
    next frame's bytes. A null text, one without a letter, or any text when no language has
    been learned is ``und`` with score 0 and not accepted.
    """
    pairs = tuple(profiles.items())

    @F.arrow_udf("struct<lang: string, score: double, accepted: boolean>")
    def predict(lettered: pa.Array) -> pa.Array:
        found = [classify(t.as_py(), pairs) if t.is_valid and pairs else (UNKNOWN, 0.0, 0.0) for t in lettered]
        return pa.StructArray.from_arrays(
            [
                pa.array([x[0] for x in found], pa.string()),
                pa.array([x[1] for x in found], pa.float64()),
                pa.array([x[0] != UNKNOWN and x[2] >= min_lead for x in found], pa.bool_()),
            ],
            ["lang", "score", "accepted"],
        )

    return predict.asNondeterministic()(F.when(text.rlike(r"\p{L}"), text))


def held_out(key: Column, folds: int, fold: int) -> Column:
    """Whether a row belongs to the test fold: ``crc32`` of its key as text, modulo ``folds``."""
    return F.crc32(key.cast("string")) % folds == fold


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict every document's language with dictionaries learned from the training folds."""
    docs = read_table(spark, folder, "documents")
    test = held_out(F.col("doc_id"), 4, 2)
    profiles = fit_profiles(docs.filter(~test))
    found = docs.select("doc_id", test.alias("held_out"), identify(F.col("text"), profiles).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score", "found.accepted")
