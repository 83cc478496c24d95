"""From raw documents to a token file set for training.

Each stage takes ``(spark, docs, folder)`` and returns a DataFrame, which is
written as Parquet and read again as the next stage's documents. ``folder``
holds the input tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from questline.llm.decontamination import decontaminate
from questline.llm.language_id import fit_profiles, identify
from questline.llm.near_duplicates import near_duplicates
from questline.llm.source_mixing import mixed_blocks
from questline.llm.token_files import token_digests, tokenizer_path
from questline.session import fresh_folder
from questline.sources.tables import read_table

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]
SEQUENCE_WORDS = 512


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents whose language cannot be told; correct the label of the others."""
    found = docs.withColumn("_found", identify(F.col("text"), fit_profiles(docs)))
    return found.filter("_found.accepted").withColumn("lang", F.col("_found.lang")).select(COLUMNS)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of every group of near copies.

    Rows are told apart by a hash of id and text, so that documents without an
    id, or with an id that others have too, are judged by their text alone.
    """
    rows = docs.withColumn("_row", F.xxhash64("doc_id", "text"))
    kept = near_duplicates(rows, key="_row").filter("_row = component_id").select("_row").distinct()
    return rows.join(kept, "_row", "left_semi").dropDuplicates(["_row"]).select(COLUMNS)


def remove_benchmark_text(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut benchmark passages out, and drop documents that are mostly benchmark text."""
    clean = decontaminate(docs, read_table(spark, folder, "benchmark"))
    return clean.withColumn("n_chars", F.length("text").cast("bigint")).select(COLUMNS)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack the sources into sequences and mix them to their weights; ``doc_id`` becomes the place in the mix."""
    return mixed_blocks(docs, block_words=SEQUENCE_WORDS).select(COLUMNS)


def write_tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Write token files in the order of the mix and report what they hold."""
    return token_digests(docs, fresh_folder(spark, "corpus"), tokenizer_path())


STAGES = [
    ("language", keep_known_languages),
    ("near duplicates", keep_one_of_each_group),
    ("decontamination", remove_benchmark_text),
    ("mixing", mix_sources),
    ("tokens", write_tokens),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of ``folder``."""
    work = fresh_folder(spark, "corpus-stages")
    docs = read_table(spark, folder, "documents")
    for n, (_, stage) in enumerate(STAGES):
        path = f"{work}/{n}"
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
