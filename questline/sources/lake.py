"""Parquet sinks: idempotent appends and keyed merges that rewrite only touched partitions.

Parquet has no ``MERGE``. A merge here reads the current rows of the
partitions the incoming batch touches, joins them with the batch, cuts the
lineage with a reliable checkpoint (so the write never reads the files it
replaces), then overwrites exactly those partitions (dynamic partition
overwrite). Appends anti-join the batch against the keys already stored in
the touched partitions, so replaying a batch writes nothing twice. One
writer per table is assumed.
"""

from __future__ import annotations

import time
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from questline.session import checkpoint_root


REPLACED = ".replaced-"


@dataclass
class WriteReport:
    written: int = 0
    inserted: int = 0
    updated: int = 0
    kept: int = 0


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its file system (local, HDFS or object store)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath)


def read_or_none(spark: SparkSession, path: str) -> DataFrame | None:
    """The table at ``path``, or None when no rows have been written there yet.

    A table that exists but cannot be read raises, and so does one whose
    replacement was interrupted: taking it for a new table would lose its rows.
    """
    if not path_exists(spark, path):
        if _siblings(spark, path + REPLACED):
            raise FileNotFoundError(f"{path} was being replaced; rename its last {REPLACED} copy back")
        return None
    try:
        return spark.read.parquet(path)
    except AnalysisException as exc:
        if exc.getCondition() == "UNABLE_TO_INFER_SCHEMA":  # a write of no rows leaves a folder without data files
            return None
        raise


def _siblings(spark: SparkSession, prefix: str) -> bool:
    jvm = spark.sparkContext._jvm
    pattern = jvm.org.apache.hadoop.fs.Path(prefix + "*")
    return bool(pattern.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(pattern))


def _rename(spark: SparkSession, old: str, new: str) -> None:
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    fs = path(old).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.rename(path(old), path(new)):
        raise OSError(f"cannot rename {old} to {new}")


def touched_values(df: DataFrame, column: str) -> list:
    """Distinct partition values of a batch (one per day: bounded by the calendar)."""
    return [r[0] for r in df.select(column).distinct().collect()]


def _write(df: DataFrame, path: str, mode: str, partition_by: str | list[str] | None) -> None:
    w = df.write.mode(mode)
    if partition_by:
        # said on each write: a session that overwrites statically would delete the other partitions
        w = w.option("partitionOverwriteMode", "dynamic")
        w = w.partitionBy(*([partition_by] if isinstance(partition_by, str) else partition_by))
    w.parquet(path)


def append_new(
    spark: SparkSession,
    path: str,
    batch: DataFrame,
    keys: list[str],
    partition_by: str | list[str] | None = None,
    prune_on: str | None = None,
) -> WriteReport:
    """Append the rows of ``batch`` whose key is not stored yet (first write wins).

    ``prune_on`` names a partition column: only the stored partitions the
    batch touches are read for the anti join.
    """
    current = read_or_none(spark, path)
    new = batch
    if current is not None:
        stored = current
        if prune_on:
            stored = current.filter(F.col(prune_on).isin(touched_values(batch, prune_on)))
        new = batch.join(stored.select(*keys), keys, "left_anti")
    obs = Observation("append")
    new = new.observe(obs, F.count(F.lit(1)).alias("rows"))
    _write(new, path, "append", partition_by)
    return WriteReport(written=obs.get["rows"], inserted=obs.get["rows"])


def merge_table(
    spark: SparkSession,
    path: str,
    incoming: DataFrame,
    keys: list[str],
    merge,
    partition_by: str | None = None,
    empty: DataFrame | None = None,
    check_unique: bool = True,
) -> WriteReport:
    """Upsert ``incoming`` into the table at ``path`` with ``merge(current, incoming)``.

    ``merge`` returns the new rows of the touched partitions with a ``_change``
    column (``inserted`` / ``updated`` / ``kept``). Duplicate keys in
    ``incoming`` are refused, since they would make the result depend on order;
    callers whose rows are unique by construction may skip that check.
    """
    if check_unique:
        dupes = incoming.groupBy(*keys).count().filter(F.col("count") > 1).limit(1).count()
        if dupes:
            raise ValueError(f"incoming rows repeat a key of {keys}")
    current = read_or_none(spark, path)
    if current is None:
        current = empty if empty is not None else incoming.limit(0)
    elif partition_by:
        current = current.filter(F.col(partition_by).isin(touched_values(incoming, partition_by)))
    checkpoint_root(spark)
    merged = merge(current, incoming).checkpoint(eager=True)
    # the change counts are gathered by the write itself, not by another pass
    obs = Observation("merge")
    changes = [F.count_if(F.col("_change") == c).alias(c) for c in ("inserted", "updated", "kept")]
    _write(merged.observe(obs, *changes).drop("_change"), path, "overwrite", partition_by)
    counts = obs.get
    return WriteReport(
        written=counts["inserted"] + counts["updated"] + counts["kept"],
        inserted=counts["inserted"],
        updated=counts["updated"],
        kept=counts["kept"],
    )


def set_aside(spark: SparkSession, path: str, partitions: list[str]) -> str:
    """Move whole partitions (``a=1/b=2``) out of a table into a new folder beside it, and return that folder.

    No file is rewritten or deleted; the storage's own lifecycle rules can clear the folder.
    """
    jpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    aside = f"{path}.expired-{time.time_ns()}"
    for part in partitions:
        target = jpath(f"{aside}/{part}")
        target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).mkdirs(target.getParent())
        _rename(spark, f"{path}/{part}", f"{aside}/{part}")
    return aside


def replace_partitions(spark: SparkSession, path: str, rows: DataFrame, partition_by: list[str]) -> None:
    """Overwrite the partitions that ``rows``, which may read ``path``, fall into."""
    checkpoint_root(spark)
    _write(rows.checkpoint(eager=True), path, "overwrite", partition_by)


def overwrite_table(spark: SparkSession, path: str, df: DataFrame, partition_by: str | None = None) -> int:
    """Replace a table with ``df``, which may read ``path``.

    The new table is written beside the old one and takes its name when it is
    complete, so a failed write leaves the old one. That one stays beside it
    under a name of its own, for readers that still use it.
    """
    obs = Observation("overwrite")
    stamp = time.time_ns()
    _write(df.observe(obs, F.count(F.lit(1)).alias("rows")), f"{path}.new-{stamp}", "error", partition_by)
    if path_exists(spark, path):
        _rename(spark, path, f"{path}{REPLACED}{stamp}")
    _rename(spark, f"{path}.new-{stamp}", path)
    return obs.get["rows"]
