"""The alert engine as a stream over indicator readings.

Readings arrive in ``mesure_le`` order. A micro-batch is folded like any set of
readings: each day of a rule is scanned by a task of its own, and summaries of
the days (the last healthy reading) are combined in order. The only thing a
batch needs from earlier ones is the incident that each rule has open. It takes
part as a firing reading before all others, so any division of the readings
into batches and tasks gives the same incidents.

Closed incidents go to a table partitioned by day; the open ones are the state
of the stream. A batch reads the state of the batch before and writes its own
beside it, so a batch that is repeated after a crash starts from the same state.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from questline.operators import alerts
from questline.session import checkpoint_root
from questline.sources.lake import append_new, read_or_none

READING_DDL = "reading_id bigint, regle string, valeur double, mesure_le timestamp"
OUT_DDL = "regle string, severite string, valeur double, seuil double, declenchee_le timestamp, resolue_le timestamp"
COLUMNS = ["regle", "severite", "valeur", "seuil", "declenchee_le", "resolue_le"]
BATCH_BYTES = 128 * 2**20  # some ten million readings
BEFORE_ALL = -(2**63)  # reading id of an incident carried over from the batch before


class AlertState:
    """Closed and open incidents of an alert stream under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.closed = os.path.join(root, "closed_incidents")
        self.slots = [os.path.join(root, f"open_incidents_{n}") for n in (0, 1)]

    def open_after(self, batch_id: int) -> DataFrame:
        """The incidents that were open after a batch; none before the first."""
        state = read_or_none(self.spark, self.slots[batch_id % 2]) if batch_id >= 0 else None
        if state is None:
            return self.spark.createDataFrame([], OUT_DDL)
        return state.filter((F.col("batch_id") == batch_id) & F.col("regle").isNotNull()).select(*COLUMNS)

    def save(self, batch_id: int, incidents: DataFrame) -> None:
        """Keep the incidents known after a batch: first the closed ones, then the state that the next batch needs."""
        closed = incidents.filter("resolue_le is not null").withColumn("day", F.to_date("declenchee_le"))
        append_new(self.spark, self.closed, closed, ["regle", "declenchee_le", "resolue_le"], "day", prune_on="day")
        mark = self.spark.createDataFrame([(None,) * len(COLUMNS)], OUT_DDL)  # tells the batch when nothing is open
        still_open = incidents.filter("resolue_le is null").unionByName(mark).withColumn("batch_id", F.lit(batch_id).cast("bigint"))
        still_open.coalesce(1).write.mode("overwrite").parquet(self.slots[batch_id % 2])  # a row for each rule at most

    def incidents(self) -> DataFrame:
        """All incidents: the closed ones and those open after the latest batch."""
        closed = read_or_none(self.spark, self.closed)
        closed = self.spark.createDataFrame([], OUT_DDL) if closed is None else closed.select(*COLUMNS)
        states = [read_or_none(self.spark, slot) for slot in self.slots]
        latest = max((s.first().batch_id for s in states if s is not None), default=-1)
        return closed.unionByName(self.open_after(latest))


def fold_batch(spark: SparkSession, readings: DataFrame, carried: DataFrame) -> DataFrame:
    """The incidents after further ``readings``: new ones, and the ``carried`` open ones, closed or still open."""
    evaluations = alerts.rule_evaluations(spark, readings)
    earlier = carried.select(
        F.lit(BEFORE_ALL).alias("reading_id"), "regle", "severite", "valeur", "seuil", F.col("declenchee_le").alias("mesure_le"), F.lit(True).alias("fires")
    )
    return alerts.evaluate_alerts(spark, evaluations.unionByName(earlier)).select(*COLUMNS)


def run_alert_stream(spark: SparkSession, source: str, out_root: str, batch_bytes: int = BATCH_BYTES) -> DataFrame:
    """Run the alert engine over the files of readings at ``source`` until all are read; return the incident table.

    A micro-batch takes as many files as fit into ``batch_bytes``: its fixed cost
    is paid for a volume of readings, however many small files they arrive in.
    """
    checkpoint_root(spark)
    state = AlertState(spark, out_root)
    readings = spark.readStream.schema(READING_DDL).option("maxBytesPerTrigger", batch_bytes).parquet(source)

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        state.save(batch_id, fold_batch(spark, batch, state.open_after(batch_id - 1)).checkpoint())

    stream = readings.writeStream.foreachBatch(on_batch).option("checkpointLocation", os.path.join(out_root, "_checkpoint"))
    stream.trigger(availableNow=True).start().awaitTermination()
    return state.incidents()
