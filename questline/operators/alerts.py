"""Alerting: rule evaluation, incident lifecycle, outbox and display text.

Six declarative rules with strict thresholds; a missing value fires. An
incident opens on a firing evaluation with none open for its rule, keeps its
first value, stays open while evaluations keep firing and closes at the first
healthy one; a relapse is a new incident. In batch form the incidents are the
islands of consecutive firing evaluations per rule, found with a two-level
scan over time buckets (see ``last_healthy_before``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from questline.functions.text import html_escape

CRITICAL = "critique"
WARNING = "avertissement"

# The monitoring rules: name, severity, comparison and threshold.
RULES = [
    ("fraicheur_frequentation", CRITICAL, ">", 90.0),
    ("completude_collecte", WARNING, "<", 100.0),
    ("latence_pipeline", WARNING, ">", 300.0),
    ("retard_entrepot_gold", CRITICAL, ">", 1.0),
    ("echecs_composants", CRITICAL, ">", 0.0),
    ("composant_muet", WARNING, ">", 0.0),
]
RULES_DDL = "regle string, severite string, comparaison string, seuil double"

INCIDENT_COLUMNS = [
    "alerte_id",
    "regle",
    "severite",
    "message",
    "valeur",
    "seuil",
    "declenchee_le",
    "resolue_le",
]


def rules_table(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(RULES, RULES_DDL)


def rule_evaluations(spark: SparkSession, readings: DataFrame) -> DataFrame:
    """One evaluation per reading of a known rule; ``fires`` when NULL or past the threshold."""
    j = with_rule(readings)
    return j.select("reading_id", "regle", "severite", "valeur", "seuil", "mesure_le", "fires")


def with_rule(values: DataFrame) -> DataFrame:
    """Add each row's rule and ``fires``; rows of unknown rules are dropped.

    The rules are literals of the projection: a join would gather all readings under six keys.
    """
    terms = [
        x
        for regle, severite, comparaison, seuil in RULES
        for x in (
            F.lit(regle),
            F.struct(F.lit(severite).alias("severite"), F.lit(comparaison).alias("comparaison"), F.lit(seuil).alias("seuil")),
        )
    ]
    rows = values.withColumn("_rule", F.try_element_at(F.create_map(*terms), F.col("regle"))).filter(F.col("_rule").isNotNull())
    past = F.when(F.col("_rule.comparaison") == ">", F.col("valeur") > F.col("_rule.seuil")).otherwise(F.col("valeur") < F.col("_rule.seuil"))
    return rows.select("*", "_rule.*", (F.col("valeur").isNull() | past).alias("fires")).drop("_rule")


def next_cycle(incidents: DataFrame, values: DataFrame, as_of: Column) -> DataFrame:
    """What one further value per rule, measured at ``as_of``, does to the incidents.

    ``action`` is ``nouvelle`` (opens), ``deja_ouverte`` (stays open), ``resolue``
    (closes) or ``nominale``; ``open_since`` is when the incident still open began.
    """
    still_open = incidents.filter(F.col("resolue_le").isNull()).groupBy("regle").agg(F.min("declenchee_le").alias("_since"))
    is_open = F.col("_since").isNotNull()
    action = (
        F.when(F.col("fires") & is_open, F.lit("deja_ouverte"))
        .when(F.col("fires"), F.lit("nouvelle"))
        .when(is_open, F.lit("resolue"))
        .otherwise(F.lit("nominale"))
    )
    since = F.when(F.col("fires"), F.coalesce("_since", as_of))
    return with_rule(values).join(still_open, "regle", "left").select(
        "regle", "severite", "valeur", "fires", action.alias("action"), since.alias("open_since"), "seuil", "comparaison"
    )


def apply_cycle(incidents: DataFrame, cycle: DataFrame, as_of: Column) -> DataFrame:
    """The incidents after ``next_cycle``: resolved ones closed at ``as_of``, new ones added."""
    healed = cycle.filter(F.col("action") == "resolue").select("regle", F.lit(True).alias("_healed"))
    closed = F.when(F.col("resolue_le").isNull() & F.col("_healed"), as_of).otherwise(F.col("resolue_le"))
    kept = incidents.join(healed, "regle", "left").withColumn("resolue_le", closed).select(*INCIDENT_COLUMNS)
    opened = cycle.filter(F.col("action") == "nouvelle").select(
        incident_id(F.col("regle"), F.col("open_since")).alias("alerte_id"),
        "regle",
        "severite",
        alert_message(F.col("regle"), F.col("valeur"), F.col("seuil"), F.col("comparaison")).alias("message"),
        "valeur",
        "seuil",
        F.col("open_since").alias("declenchee_le"),
        F.lit(None).cast("timestamp").alias("resolue_le"),
    )
    return kept.unionByName(opened)


def alert_message(regle: Column, valeur: Column, seuil: Column, comparaison: Column) -> Column:
    """Human text naming the value and the threshold."""
    shown = F.coalesce(F.format_string("%.2f", valeur), F.lit("absente"))
    return F.format_string("%s : valeur %s, seuil %s %.2f", regle, shown, comparaison, seuil)


def incident_id(regle: Column, *opened: Column) -> Column:
    """A stable 64-bit id from the rule and what opened the incident: its instant and, where known, its reading."""
    return F.xxhash64(regle, *opened)


def last_healthy_before(evaluations: DataFrame, bucket: str = "day") -> DataFrame:
    """Add ``_lhb``: the key ``(mesure_le, reading_id)`` of the rule's latest healthy evaluation strictly before each row.

    A two-level scan, so no rule is ever sorted in a single task: rows are
    scanned within ``(regle, time bucket)`` in parallel, and a small table of
    per-bucket last healthy keys (rules x buckets rows) carries the value
    across bucket boundaries.
    """
    key = F.struct("mesure_le", "reading_id")
    healthy_key = F.when(~F.col("fires"), key)
    b = F.to_date("mesure_le") if bucket == "day" else F.date_trunc(bucket, "mesure_le")
    rows = evaluations.withColumn("_b", b)
    within = Window.partitionBy("regle", "_b").orderBy("mesure_le", "reading_id").rowsBetween(Window.unboundedPreceding, -1)
    rows = rows.withColumn("_local", F.max(healthy_key).over(within))
    buckets = rows.groupBy("regle", "_b").agg(F.max(healthy_key).alias("_last"))
    before = Window.partitionBy("regle").orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    carry = buckets.withColumn("_carry", F.max("_last").over(before)).select("regle", "_b", "_carry")
    return rows.join(carry, ["regle", "_b"]).withColumn("_lhb", F.coalesce("_local", "_carry")).drop("_b", "_local", "_carry")


def evaluate_alerts(spark: SparkSession, evaluations: DataFrame, bucket: str = "day") -> DataFrame:
    """Incidents from evaluations ordered by ``(mesure_le, reading_id)`` within each rule.

    Firing evaluations that share their latest preceding healthy evaluation
    form one incident: it opens at the earliest of them (keeping its value)
    and closes at the next healthy evaluation, which is the healthy row whose
    own latest preceding healthy evaluation is that same one.
    """
    rows = last_healthy_before(evaluations, bucket)
    key = F.struct("mesure_le", "reading_id")
    opens = rows.filter("fires").groupBy("regle", "_lhb").agg(
        F.min_by(F.struct("severite", "valeur", "seuil", "mesure_le", "reading_id"), key).alias("o")
    )
    closes = rows.filter(~F.col("fires")).select(
        F.col("regle").alias("_cr"), F.col("_lhb").alias("_clhb"), F.col("mesure_le").alias("resolue_le")
    )
    inc = opens.join(
        closes, (opens["regle"] == closes["_cr"]) & opens["_lhb"].eqNullSafe(closes["_clhb"]), "left"
    ).select(
        "regle",
        F.col("o.severite").alias("severite"),
        F.col("o.valeur").alias("valeur"),
        F.col("o.seuil").alias("seuil"),
        F.col("o.mesure_le").alias("declenchee_le"),
        F.col("o.reading_id").alias("_opener"),
        "resolue_le",
    )
    inc = inc.join(rules_table(spark).select("regle", "comparaison"), "regle")
    return inc.select(
        incident_id(F.col("regle"), F.col("declenchee_le"), F.col("_opener")).alias("alerte_id"),
        "regle",
        "severite",
        alert_message(F.col("regle"), F.col("valeur"), F.col("seuil"), F.col("comparaison")).alias("message"),
        "valeur",
        "seuil",
        "declenchee_le",
        "resolue_le",
    )


def _numbered(df: DataFrame, order: list[Column]) -> DataFrame:
    return df.withColumn("position", F.row_number().over(Window.orderBy(*order)).cast("int"))


def open_alerts(incidents: DataFrame) -> DataFrame:
    """Unresolved incidents: critical first, then oldest, then by rule.

    A rule has at most one open incident, so the global numbering sorts no
    more rows than there are rules.
    """
    crit_first = F.when(F.col("severite") == CRITICAL, F.lit(0)).otherwise(F.lit(1))
    rows = incidents.filter(F.col("resolue_le").isNull())
    return _numbered(rows, [crit_first, F.col("declenchee_le").asc(), F.col("regle").asc()]).select(
        "position", "regle", "severite", "valeur", "declenchee_le"
    ).orderBy("position")


def recent_alerts(incidents: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` latest incidents, open or closed."""
    order = [F.col("declenchee_le").desc(), F.col("regle").asc()]
    top = incidents.orderBy(*order).limit(k)
    return _numbered(top, order).select(
        "position", "regle", "severite", "valeur", "declenchee_le", "resolue_le"
    ).orderBy("position")


def notification_outbox(incidents: DataFrame, receipts: DataFrame | None = None) -> DataFrame:
    """Pending notifications: unannounced critical openings, and closings whose opening was announced.

    ``receipts`` holds delivery stamps per incident (``regle, declenchee_le,
    notifiee_le, resolution_notifiee_le``); only delivered items are stamped,
    so a failed delivery stays pending.
    """
    if receipts is None:
        stamped = incidents.withColumn("notifiee_le", F.lit(None).cast("timestamp")).withColumn(
            "resolution_notifiee_le", F.lit(None).cast("timestamp")
        )
    else:
        r = receipts.groupBy("regle", "declenchee_le").agg(
            F.max("notifiee_le").alias("notifiee_le"), F.max("resolution_notifiee_le").alias("resolution_notifiee_le")
        )
        stamped = incidents.join(r, ["regle", "declenchee_le"], "left")
    openings = stamped.filter(
        F.col("resolue_le").isNull() & (F.col("severite") == CRITICAL) & F.col("notifiee_le").isNull()
    ).withColumn("kind", F.lit("ouverture"))
    closings = stamped.filter(
        F.col("resolue_le").isNotNull() & F.col("notifiee_le").isNotNull() & F.col("resolution_notifiee_le").isNull()
    ).withColumn("kind", F.lit("fermeture"))
    cols = ["kind", "regle", "severite", "declenchee_le", "resolue_le"]
    return openings.select(*cols).unionByName(closings.select(*cols))


def stamp_deliveries(outbox: DataFrame, delivered: DataFrame, at: Column) -> DataFrame:
    """Receipt rows for the delivered items only (``kind, regle, declenchee_le``)."""
    ok = outbox.join(delivered.select("kind", "regle", "declenchee_le"), ["kind", "regle", "declenchee_le"], "left_semi")
    return ok.select(
        "regle",
        "declenchee_le",
        F.when(F.col("kind") == "ouverture", at).cast("timestamp").alias("notifiee_le"),
        F.when(F.col("kind") == "fermeture", at).cast("timestamp").alias("resolution_notifiee_le"),
    )


def duration_text(minutes: Column) -> Column:
    """``N min`` under two hours, else ``H h MM``."""
    return F.when(minutes < 120, F.format_string("%d min", minutes)).otherwise(
        F.format_string("%d h %02d", F.floor(minutes / 60).cast("long"), F.pmod(minutes, F.lit(60)).cast("long"))
    )


def incident_report(incidents: DataFrame, as_of: Column, zone: str = "Europe/Paris") -> DataFrame:
    """Display columns per incident: floored duration, local times, escaped rule name."""
    end = F.coalesce(F.col("resolue_le"), as_of)
    minutes = F.floor((F.unix_micros(end) - F.unix_micros(F.col("declenchee_le"))) / F.lit(60_000_000)).cast("long")
    opened_local = F.from_utc_timestamp(F.col("declenchee_le"), zone)
    closed_local = F.from_utc_timestamp(F.col("resolue_le"), zone)
    return incidents.select(
        "regle",
        "declenchee_le",
        minutes.alias("minutes"),
        duration_text(minutes).alias("duration_text"),
        F.date_format(opened_local, "HH:mm").alias("opened_time"),
        F.date_format(opened_local, "dd/MM").alias("opened_date"),
        F.date_format(closed_local, "HH:mm").alias("closed_time"),
        html_escape(F.col("regle")).alias("regle_html"),
    )
