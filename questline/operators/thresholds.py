"""Replaying alert rules under every possible threshold.

Trying each threshold on all readings would take their square. Instead every
reading has the level above which a threshold keeps it quiet, and it fires for
all thresholds below. Readings, open minutes and openings are added up per
level, and one running total over the levels answers every threshold: an
incident opens under the thresholds between a reading's level and the lower one
before it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from questline.operators import alerts

SLICES = 64  # of each rule's levels, summed by tasks of their own
SUMS = ["n", "micros", "rises", "falls"]


def _neighbours(rows: DataFrame, as_of: Column) -> DataFrame:
    """Add ``before`` (the level of the rule's reading before) and ``until`` (the instant of the next one, else ``as_of``).

    Each day of a rule is sorted by itself; the days are joined up through their first and last readings.
    """
    order = ["mesure_le", "reading_id"]
    key = F.struct(*order)
    rows = rows.withColumn("_day", F.to_date("mesure_le"))
    days = rows.groupBy("regle", "_day").agg(F.max_by("level", key).alias("_last"), F.min("mesure_le").alias("_first"))
    by_day = Window.partitionBy("regle").orderBy("_day")
    days = days.select("regle", "_day", F.lag("_last").over(by_day).alias("_earlier"), F.lead("_first").over(by_day).alias("_later"))
    within = Window.partitionBy("regle", "_day").orderBy(*order)
    rows = rows.withColumn("before", F.lag("level").over(within)).withColumn("until", F.lead("mesure_le").over(within))
    return rows.join(days, ["regle", "_day"]).withColumn("before", F.coalesce("before", "_earlier")).withColumn("until", F.coalesce("until", "_later", as_of))


def _totals_above(levels: DataFrame) -> DataFrame:
    """For each level of a rule, the sums over all higher ones."""
    bounds = levels.groupBy("regle").agg(F.percentile_approx("level.x", [n / SLICES for n in range(1, SLICES)]).alias("_bounds"))
    kind, x = F.col("level.kind"), F.col("level.x")
    part = F.when(kind == 1, F.size(F.filter("_bounds", lambda b: b < x))).otherwise(F.when(kind == 0, -1).otherwise(SLICES))
    sliced = levels.join(F.broadcast(bounds), "regle").withColumn("_slice", part)  # a row for each rule
    slices = sliced.groupBy("regle", "_slice").agg(*[F.sum(c).alias(c) for c in SUMS])
    higher = lambda *by: Window.partitionBy(*by).rowsBetween(Window.unboundedPreceding, -1)
    carried = slices.select("regle", "_slice", *[F.sum(c).over(higher("regle").orderBy(F.desc("_slice"))).alias(f"_{c}") for c in SUMS])
    within = higher("regle", "_slice").orderBy(F.desc("level"))
    total = lambda c: F.coalesce(F.sum(c).over(within), F.lit(0)) + F.coalesce(f"_{c}", F.lit(0))
    return sliced.join(carried, ["regle", "_slice"]).select("regle", "level", *[total(c).alias(c) for c in SUMS])


def review_thresholds(readings: DataFrame, rules: DataFrame, as_of: Column) -> DataFrame:
    """How often each rule would fire, open incidents and stay open under its present threshold and under each value it ever read."""
    above = F.col("comparaison") == ">"
    signed = lambda c: F.when(above, F.col(c)).otherwise(-F.col(c)) + 0.0
    level = lambda kind, x: F.struct(F.lit(kind).alias("kind"), x.alias("x"))
    known = alerts.with_rule(readings.filter(F.col("mesure_le") <= as_of))
    normal = F.col("valeur").isNotNull() & ~F.isnan("valeur")
    # 0: never fires, 1: fires for thresholds on one side, 2: always fires
    rows = known.withColumn("level", F.when(normal, level(1, signed("valeur"))).when(F.col("fires"), level(2, F.lit(0.0))).otherwise(level(0, F.lit(0.0))))
    rows = _neighbours(rows.select("regle", "reading_id", "mesure_le", "level"), as_of)
    before = F.coalesce("before", level(0, F.lit(0.0)))
    rises = F.col("level") > before
    zero, one = F.lit(0).cast("bigint"), F.lit(1).cast("bigint")
    micros = F.unix_micros("until") - F.unix_micros("mesure_le")
    own = rows.select("regle", "level", one.alias("n"), micros.alias("micros"), F.when(rises, one).otherwise(zero).alias("rises"), zero.alias("falls"))
    fallen = rows.filter(rises).select("regle", before.alias("level"), zero.alias("n"), zero.alias("micros"), zero.alias("rises"), one.alias("falls"))
    present = rules.select("regle", level(1, signed("seuil")).alias("level"), *[zero.alias(c) for c in SUMS])
    levels = own.unionByName(fallen).unionByName(present).groupBy("regle", "level").agg(*[F.sum(c).alias(c) for c in SUMS])
    last = rows.groupBy("regle").agg(F.max_by("level", F.struct("mesure_le", "reading_id")).alias("_last"))
    found = _totals_above(levels).filter("level.kind = 1").join(rules, "regle").join(last, "regle", "left")
    seuil = F.when(above, F.col("level.x")).otherwise(-F.col("level.x")) + 0.0
    return found.select(
        "regle", seuil.alias("seuil"), (seuil == F.col("seuil")).alias("is_current"), F.col("n").alias("firing"), (F.col("rises") - F.col("falls")).alias("incidents"),
        (F.col("micros") / 60_000_000).alias("minutes_open"), F.coalesce(F.col("_last") > F.col("level"), F.lit(False)).alias("open_at_end"),
    )
