"""Late messages, retention, write-time rules and monitoring cycles."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from questline.functions.time import as_timestamp
from questline.operators import alerts, quality
from questline.plans import gold, monitoring
from questline.plans.platform import Platform
from questline.sources.lake import read_or_none
from questline.streaming.ingest import IngestPaths, ingest_batch

AS_OF = "2026-03-31T00:00:00+00:00"


def _same(a, b):
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def test_late_messages_bring_gold_up_to_date(spark, data_dir, scratch):
    folder = os.path.join(data_dir, "sf0.001")
    silver, paths = IngestPaths(os.path.join(scratch, "silver")), gold.GoldPaths(os.path.join(scratch, "gold"))
    p = Platform(spark, folder, silver=silver.root)
    messages = p.tables.topic_messages
    late = F.col("timestamp") >= as_timestamp(gold.LATE_CUTOFF)
    ingest_batch(spark, messages.filter(~late), p.mapping, silver)
    gold.promote(spark, p, paths, strict=False)
    stored = lambda: spark.read.parquet(paths.popularity).select(*gold.gold.POPULARITY_COLUMNS)
    before = stored().checkpoint()
    changed = [gold.promote_late(spark, messages.filter(late & (F.col("offset") % 2 == n)), p.mapping, silver, paths) for n in (1, 0)]
    everything = Platform(spark, folder).popularity
    assert _same(stored(), everything) and not _same(before, everything)
    assert not changed[0].isEmpty()
    assert gold.promote_late(spark, messages.filter(late), p.mapping, silver, paths).isEmpty()


def test_every_broken_rule_is_named(spark):
    def broken(target, sql):
        return [sorted(r["_failed"]) for r in quality.constraint_failures(spark.sql(sql), quality.batch_rules(target)).collect()]

    cases = "SELECT * FROM VALUES (1L, true, now(), 5L), (NULL, false, NULL, -1L), (2L, false, now(), NULL) AS t(steam_appid, _known, collected_at, player_count)"
    assert broken("player_count_events", cases) == [
        [],
        ["collected_at_missing", "player_count_negative", "steam_appid_missing"],
        ["player_count_missing", "steam_appid_unknown"],
    ]
    price = "SELECT 1L AS steam_appid, true AS _known, now() AS collected_at, 0 AS price_final, -1 AS price_initial, 101 AS discount_percent"
    assert broken("price_snapshots", price) == [["discount_percent_range", "price_initial_negative"]]
    assert broken("reponses_brutes", "SELECT false AS exploitable, CAST(NULL AS STRING) AS motif_rejet") == [["reject_without_reason"]]


def test_cycle_opens_keeps_and_closes_incidents(spark):
    readings = spark.sql("""SELECT id AS reading_id, r AS regle, CAST(v AS DOUBLE) AS valeur, TIMESTAMP'2026-03-30 10:00:00' AS mesure_le
        FROM VALUES (1L, 'latence_pipeline', 400), (2L, 'echecs_composants', 3), (3L, 'composant_muet', 0), (4L, 'no such rule', 9) AS t(id, r, v)""")
    before = alerts.evaluate_alerts(spark, alerts.rule_evaluations(spark, readings))
    values = spark.sql("""SELECT r AS regle, CAST(v AS DOUBLE) AS valeur
        FROM VALUES ('latence_pipeline', 300), ('echecs_composants', 1), ('composant_muet', NULL), ('completude_collecte', 100) AS t(r, v)""")
    cycle = alerts.next_cycle(before, values, as_timestamp(AS_OF)).checkpoint()
    assert {r["regle"]: r["action"] for r in cycle.collect()} == {
        "latence_pipeline": "resolue", "echecs_composants": "deja_ouverte", "composant_muet": "nouvelle", "completude_collecte": "nominale",
    }
    after = {r["regle"]: r["resolue_le"] is None for r in alerts.apply_cycle(before, cycle, as_timestamp(AS_OF)).collect()}
    assert after == {"latence_pipeline": False, "echecs_composants": True, "composant_muet": True}


def test_notifications_that_fail_stay_pending(spark, data_dir, scratch):
    folder = os.path.join(data_dir, "sf0.001")
    seen = []

    def deliver(ok):
        def send(outbox):
            seen.append(outbox.count())
            return outbox if ok else outbox.limit(0)

        return send

    rows = monitoring.supervise(spark, folder, scratch, deliver(False))
    assert rows.count() == len(alerts.RULES)
    table = read_or_none(spark, os.path.join(scratch, "alertes"))
    for ok in (True, True):
        monitoring.deliver_pending(spark, table, scratch, deliver(ok))
    assert seen[0] == seen[1] and seen[2] == 0
