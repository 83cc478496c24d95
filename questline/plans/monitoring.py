"""Monitoring and alerting jobs and queries over one folder of inputs.

The supervision cycle: compute the six indicators at ``as_of``
(``supervision_metrics``), evaluate readings against the rules, fold them
into incidents, list what to announce, and publish the platform status and
the twice-daily heartbeat. Jobs that write (incident table, receipts, digest)
log their run like every other component.
"""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from questline.operators import alerts, events, monitoring, quality, stats, thresholds
from questline.plans.platform import DEFAULT_AS_OF, Platform
from questline.session import checkpoint_root, fresh_folder
from questline.sources.lake import overwrite_table, read_or_none
from questline.sources.tables import stream_path
from questline.sources.runlog import RunLog
from questline.streaming.alerts import run_alert_stream

GATE_AS_OF = "2026-03-30T12:00:00+00:00"
ALERT_COMPONENT = monitoring.ALERT_ENGINE
NOTIFIER_COMPONENT = "notificateur"
HEARTBEAT_COMPONENT = "battement"
GATE_COMPONENT = "controle_ingestion"
ESCALATION_COMPONENT = "escalade"


def _ledger(p: Platform) -> DataFrame:
    return monitoring.run_ledger(p.tables.run_events)


def _players(p: Platform) -> DataFrame:
    return events.player_events(p.stored)


# ------------------------------------------------------------ runs and indicators


def write_run_table(spark: SparkSession, run_events: DataFrame, path: str) -> DataFrame:
    """Fold the run log into the run table at ``path`` and return the table."""
    overwrite_table(spark, path, monitoring.run_ledger(run_events))
    return spark.read.parquet(path)


def run_ledger(spark: SparkSession, folder: str) -> DataFrame:
    path = os.path.join(fresh_folder(spark, "runs"), "runs")
    return write_run_table(spark, Platform(spark, folder).tables.run_events, path)


def reliability(spark: SparkSession, folder: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    p = Platform(spark, folder, as_of)
    return monitoring.reliability(_ledger(p), p.as_of)


def silent_components(spark: SparkSession, folder: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    p = Platform(spark, folder, as_of)
    return monitoring.silent_components(spark, _ledger(p), p.as_of)


def freshness(spark: SparkSession, folder: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    p = Platform(spark, folder, as_of)
    return monitoring.freshness(_players(p), p.price_snapshots, p.as_of)


def completeness(spark: SparkSession, folder: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    p = Platform(spark, folder, as_of)
    return monitoring.completeness(p.mapping, _players(p), p.as_of)


def check_ingestion(spark: SparkSession, p: Platform, out_root: str) -> DataFrame:
    """The gate after an ingestion; the logged run is a failed one when the gate does not pass."""
    checkpoint_root(spark)
    with RunLog(spark, os.path.join(out_root, "run_events")).run(GATE_COMPONENT) as run:
        gate = monitoring.ingestion_gate(_players(p), events.viewer_events(p.stored), _ledger(p), p.as_of).checkpoint()
        row = gate.first()
        run.records_in = row.player_rows + row.viewer_rows
        run.error = None if row.passed else f"ingestion gate failed: {row.asDict()}"
    return gate


def ingestion_gate(spark: SparkSession, folder: str, as_of: str = GATE_AS_OF) -> DataFrame:
    return check_ingestion(spark, Platform(spark, folder, as_of), fresh_folder(spark, "gate"))


def _indicators(p: Platform) -> dict[str, DataFrame]:
    ledger = _ledger(p)
    players = _players(p)
    return {
        "freshness": monitoring.feed_freshness(players, "frequentation", p.as_of),
        "completeness": monitoring.completeness(p.mapping, players, p.as_of),
        "latency": stats.latency(p.stored, p.as_of),
        "gold_lag": quality.gold_lag(p.popularity, p.dim, p.as_of),
        "failed": monitoring.failed_runs(ledger, p.as_of).agg(F.count(F.lit(1)).alias("n")),
        "silent": monitoring.silent_components(p.spark, ledger, p.as_of).agg(F.count(F.lit(1)).alias("n")),
    }


def metric_rows(indicators: dict[str, DataFrame]) -> DataFrame:
    """The six monitored indicators as ``(regle, valeur)`` rows."""
    values = [
        ("fraicheur_frequentation", "freshness", "age_minutes"),
        ("completude_collecte", "completeness", "completion_pct"),
        ("latence_pipeline", "latency", "p95_s"),
        ("retard_entrepot_gold", "gold_lag", "lag_days"),
        ("echecs_composants", "failed", "n"),
        ("composant_muet", "silent", "n"),
    ]
    rows = [indicators[name].select(F.lit(rule).alias("regle"), F.col(value).cast("double").alias("valeur")) for rule, name, value in values]
    return reduce(DataFrame.unionByName, rows)


def supervision_metrics(spark: SparkSession, folder: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """The six monitored indicators at ``as_of``."""
    return metric_rows(_indicators(Platform(spark, folder, as_of)))


# ------------------------------------------------------------ alerts


def rule_evaluations(spark: SparkSession, folder: str) -> DataFrame:
    return alerts.rule_evaluations(spark, Platform(spark, folder).tables.metric_readings)


def incidents(spark: SparkSession, folder: str) -> DataFrame:
    return alerts.evaluate_alerts(spark, rule_evaluations(spark, folder))


def run_alert_engine(spark: SparkSession, folder: str, out_root: str) -> DataFrame:
    """Write the incident table under ``out_root``, log the engine's run and return the table."""
    path = os.path.join(out_root, "alertes")
    with RunLog(spark, os.path.join(out_root, "run_events")).run(ALERT_COMPONENT) as run:
        run.records_written = overwrite_table(spark, path, incidents(spark, folder))
    return spark.read.parquet(path)


def evaluate_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Fold the rule evaluations into the incident table (batch form of the alert engine)."""
    return run_alert_engine(spark, folder, fresh_folder(spark, "incidents"))


def streaming_alert_lifecycle(spark: SparkSession, folder: str) -> DataFrame:
    """Run the alert engine as a stream over the readings; return the final incidents."""
    return run_alert_stream(spark, stream_path(folder, "metric_readings"), fresh_folder(spark, "alert-stream"))


def escalate_critical(spark: SparkSession, rows: DataFrame, out_root: str) -> DataFrame:
    """The open ones of the given incidents; the logged run is a failed one while any of them is critical."""
    checkpoint_root(spark)
    with RunLog(spark, os.path.join(out_root, "run_events")).run(ESCALATION_COMPONENT) as run:
        still_open = alerts.open_alerts(rows).checkpoint()
        run.records_in = still_open.count()
        critical = still_open.filter(F.col("severite") == alerts.CRITICAL).count()
        run.error = f"{critical} critical incidents are open" if critical else None
    return still_open


def open_alerts(spark: SparkSession, folder: str) -> DataFrame:
    return escalate_critical(spark, incidents(spark, folder), fresh_folder(spark, "escalation"))


def recent_alerts(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    return alerts.recent_alerts(incidents(spark, folder), k)


def deliver_pending(spark: SparkSession, rows: DataFrame, out_root: str, deliver) -> DataFrame:
    """Deliver what is pending for the given incidents with ``deliver(outbox) -> delivered rows``; return the outbox.

    Only delivered items are stamped. The stamps lie under ``out_root/receipts``
    and the next run reads them, so a failed delivery is pending again and a
    delivered one is never sent twice.
    """
    checkpoint_root(spark)
    receipts_path = os.path.join(out_root, "receipts")
    with RunLog(spark, os.path.join(out_root, "run_events")).run(NOTIFIER_COMPONENT) as run:
        outbox = alerts.notification_outbox(rows, read_or_none(spark, receipts_path)).checkpoint()
        run.records_in = outbox.count()
        stamps = alerts.stamp_deliveries(outbox, deliver(outbox), F.current_timestamp()).checkpoint()
        run.records_written = stamps.count()
        stamps.write.mode("append").parquet(receipts_path)
    return outbox


def table_delivery(spark: SparkSession, path: str):
    """A way to deliver rows: append them to the table at ``path``."""

    def deliver(rows: DataFrame) -> DataFrame:
        rows.write.mode("append").parquet(path)
        return rows

    return deliver


def review_alert_thresholds(spark: SparkSession, folder: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Quarterly review: which thresholds never fire and which fire too often."""
    p = Platform(spark, folder, as_of)
    return thresholds.review_thresholds(p.tables.metric_readings, alerts.rules_table(spark), p.as_of)


def notify_alert_changes(spark: SparkSession, folder: str) -> DataFrame:
    """A first run: announce the open critical incidents in a table of notifications."""
    out = fresh_folder(spark, "notifications")
    return deliver_pending(spark, incidents(spark, folder), out, table_delivery(spark, os.path.join(out, "notifications")))


def incident_report(spark: SparkSession, folder: str, as_of: str = DEFAULT_AS_OF, zone: str = "Europe/Paris") -> DataFrame:
    p = Platform(spark, folder, as_of)
    return alerts.incident_report(incidents(spark, folder), p.as_of, zone)


# ------------------------------------------------------------ status and heartbeat


def platform_status(spark: SparkSession, folder: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    ind = _indicators(Platform(spark, folder, as_of))
    open_inc = incidents(spark, folder).filter(F.col("resolue_le").isNull())
    return monitoring.platform_status(ind["freshness"], ind["completeness"], ind["latency"], ind["gold_lag"], open_inc)


def heartbeat(spark: SparkSession, folder: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """The digest rows: monitor state, platform status, open incidents, idle components."""
    p = Platform(spark, folder, as_of)
    ledger = _ledger(p)
    status = platform_status(spark, folder, as_of).select(
        F.lit("statut").alias("section"), F.col("element").alias("name"), F.col("etat").alias("state")
    )
    open_rows = alerts.open_alerts(incidents(spark, folder)).select(
        F.lit("alerte").alias("section"), F.col("regle").alias("name"), F.col("severite").alias("state")
    )
    return (
        monitoring.monitor_state(ledger, p.as_of)
        .unionByName(status)
        .unionByName(open_rows)
        .unionByName(monitoring.idle_components(ledger, p.as_of))
    )


def send_heartbeat(spark: SparkSession, rows: DataFrame, out_root: str, deliver) -> DataFrame:
    """Send the digest with ``deliver(rows)``, log the run and return what was sent."""
    checkpoint_root(spark)
    with RunLog(spark, os.path.join(out_root, "run_events")).run(HEARTBEAT_COMPONENT) as run:
        digest = rows.checkpoint()
        run.records_in = digest.count()
        deliver(digest)
        run.records_written = run.records_in
    return digest


def supervision_heartbeat(spark: SparkSession, folder: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Write the twice-daily digest to a table of digests and return it."""
    out = fresh_folder(spark, "heartbeat")
    return send_heartbeat(spark, heartbeat(spark, folder, as_of), out, table_delivery(spark, os.path.join(out, "digests")))


def usage_by_warehouse(spark: SparkSession, folder: str) -> DataFrame:
    """Credits used by each warehouse, largest consumer first."""
    return quality.usage_by_warehouse(Platform(spark, folder).tables.warehouse_metering)


def supervise(spark: SparkSession, folder: str, out_root: str, deliver, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """One monitoring cycle at ``as_of``: measure, evaluate, update the incident table, notify.

    Returns a row per rule. Open critical incidents make the logged run a failed one.
    """
    checkpoint_root(spark)
    with RunLog(spark, os.path.join(out_root, "run_events")).run(ALERT_COMPONENT) as run:
        p = Platform(spark, folder, as_of)
        readings = p.tables.metric_readings.filter(F.col("mesure_le") <= p.as_of)
        before = alerts.evaluate_alerts(spark, alerts.rule_evaluations(spark, readings)).checkpoint(eager=True)
        cycle = alerts.next_cycle(before, supervision_metrics(spark, folder, as_of), p.as_of).checkpoint(eager=True)
        table = os.path.join(out_root, "alertes")
        overwrite_table(spark, table, alerts.apply_cycle(before, cycle, p.as_of))
        deliver_pending(spark, spark.read.parquet(table), out_root, deliver)
        opened, critical = cycle.agg(
            F.count_if(F.col("action") == "nouvelle"),
            F.count_if(F.col("open_since").isNotNull() & (F.col("severite") == alerts.CRITICAL)),
        ).first()
        run.records_in, run.records_written = len(alerts.RULES), opened
        run.error = f"{critical} critical incidents are open" if critical else None
    return cycle.select("regle", "severite", "valeur", "fires", "action", "open_since")


def run_supervision_cycle(spark: SparkSession, folder: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """A monitoring cycle into a new folder, where notifications are written as a table."""
    out = fresh_folder(spark, "supervision")
    return supervise(spark, folder, out, table_delivery(spark, os.path.join(out, "notifications")), as_of)
