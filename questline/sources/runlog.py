"""The job run log: one start event and one end event per run.

Events have the shape of the ``run_events`` input table, so the run ledger
operator folds the platform's own runs like any other. A run killed before
its end event stays ``started``. Each event is a small file of its own until
``compact`` gathers them.
"""

from __future__ import annotations

import datetime as dt
import time
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from questline.sources.lake import read_or_none, set_aside

RUN_EVENT_DDL = (
    "event_id bigint, run_id bigint, component string, status string, event_at timestamp, "
    "records_in bigint, records_written bigint, error_message string"
)
ERROR_CHARS = 2000
FULL_BYTES = 64_000_000  # files of this size are not gathered again


@dataclass
class Run:
    """What a run reports at its end; an ``error`` marks it as failed."""

    records_in: int | None = None
    records_written: int | None = None
    error: str | None = None


class RunLog:
    """Append-only run events at ``path`` (Parquet)."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def _append(self, row: tuple) -> None:
        self.spark.createDataFrame([row], RUN_EVENT_DDL).coalesce(1).write.mode("append").parquet(self.path)

    def _read(self, *paths: str) -> DataFrame:
        return self.spark.read.schema(RUN_EVENT_DDL).parquet(*paths)

    def events(self) -> DataFrame:
        """Every event once, also while the log is being compacted."""
        return self._read(self.path).distinct()

    def compact(self, full_bytes: int = FULL_BYTES) -> int:
        """Gather the events of small files into one; return how many files that were.

        Those files stay in the log until the next call, for readers that have
        listed them already, and are then moved to a folder beside it. A call that
        fails part way loses no event, and the next one makes up for it.
        """
        listed = f"{self.path}.gathered"
        known = read_or_none(self.spark, listed)
        gathered = {r["file"] for r in known.collect()} if known is not None else set()
        sizes = {r["file_name"]: r["file_size"] for r in self._read(self.path).select("_metadata.file_name", "_metadata.file_size").distinct().collect()}
        if gathered & sizes.keys():
            set_aside(self.spark, self.path, sorted(gathered & sizes.keys()))
        small = sorted(name for name, size in sizes.items() if size < full_bytes and name not in gathered)
        if len(small) < 2:
            small = []
        else:
            self._read(*[f"{self.path}/{name}" for name in small]).distinct().coalesce(1).write.mode("append").parquet(self.path)
        self.spark.createDataFrame([(name,) for name in small], "file string").coalesce(1).write.mode("overwrite").parquet(listed)
        return len(small)

    def start(self, component: str) -> int:
        run_id = time.time_ns()
        self._append((run_id, run_id, component, "started", dt.datetime.now(dt.timezone.utc), None, None, None))
        return run_id

    def finish(
        self,
        run_id: int,
        component: str,
        ok: bool,
        records_in: int | None = None,
        records_written: int | None = None,
        error: str | None = None,
    ) -> None:
        status = "success" if ok else "failed"
        message = error[:ERROR_CHARS] if error else None
        self._append(
            (time.time_ns(), run_id, component, status, dt.datetime.now(dt.timezone.utc), records_in, records_written, message)
        )

    @contextmanager
    def run(self, component: str) -> Iterator[Run]:
        """Log the block as one run; if it raises, the run is logged as failed with the error's text."""
        run, run_id = Run(), self.start(component)
        try:
            yield run
        except Exception as exc:
            self.finish(run_id, component, False, run.records_in, run.records_written, f"{type(exc).__name__}: {exc}")
            raise
        self.finish(run_id, component, run.error is None, run.records_in, run.records_written, run.error)
