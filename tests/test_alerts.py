"""Alerts: rule thresholds, the incident lifecycle, outbox and display text."""

from __future__ import annotations

import datetime as dt
import os
import shutil

import pandas as pd
from pyspark.sql import functions as F

from questline.functions.time import as_timestamp
from questline.operators import alerts
from questline.streaming.alerts import fold_batch, run_alert_stream

READING_DDL = "reading_id bigint, regle string, valeur double, mesure_le timestamp"
T0 = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)


def _t(minutes):
    return T0 + dt.timedelta(minutes=minutes)


def _sequence():
    # healthy, firing twice, healthy, relapse, missing value (fires), plus another rule
    return [
        (1, "fraicheur_frequentation", 10.0, _t(0)),
        (2, "fraicheur_frequentation", 95.0, _t(15)),
        (3, "fraicheur_frequentation", 120.0, _t(30)),
        (4, "fraicheur_frequentation", 20.0, _t(45)),
        (5, "fraicheur_frequentation", 91.0, _t(60)),
        (6, "fraicheur_frequentation", None, _t(75)),
        (7, "completude_collecte", 100.0, _t(0)),
        (8, "completude_collecte", 99.9, _t(15)),
        (9, "regle_inconnue", 1.0, _t(15)),
    ]


def test_rules_are_strict_and_null_fires(spark):
    rows = [(1, "fraicheur_frequentation", 90.0, T0), (2, "completude_collecte", 100.0, T0),
            (3, "echecs_composants", 0.0, T0), (4, "latence_pipeline", None, T0), (5, "autre", 1e9, T0)]
    ev = {r["reading_id"]: r["fires"] for r in alerts.rule_evaluations(spark, spark.createDataFrame(rows, READING_DDL)).collect()}
    assert ev == {1: False, 2: False, 3: False, 4: True}


def test_lifecycle_open_hold_close_relapse(spark):
    readings = spark.createDataFrame(_sequence(), READING_DDL)
    inc = alerts.evaluate_alerts(spark, alerts.rule_evaluations(spark, readings)).collect()
    got = sorted((r["regle"], r["declenchee_le"], r["valeur"], r["resolue_le"]) for r in inc)
    naive = lambda x: x.replace(tzinfo=None)
    assert [(a, naive(b), c, naive(d) if d else None) for a, b, c, d in got] == [
        ("completude_collecte", naive(_t(15)), 99.9, None),
        ("fraicheur_frequentation", naive(_t(15)), 95.0, naive(_t(45))),
        ("fraicheur_frequentation", naive(_t(60)), 91.0, None),
    ]
    assert len({r["alerte_id"] for r in inc}) == 3 and all(r["message"] for r in inc)
    opened = alerts.open_alerts(spark.createDataFrame(inc)).collect()
    assert [r["regle"] for r in opened] == ["fraicheur_frequentation", "completude_collecte"]


def test_outbox_only_delivered_are_stamped(spark):
    readings = spark.createDataFrame(_sequence(), READING_DDL)
    inc = alerts.evaluate_alerts(spark, alerts.rule_evaluations(spark, readings))
    first = alerts.notification_outbox(inc)
    assert [(r["kind"], r["regle"]) for r in first.collect()] == [("ouverture", "fraicheur_frequentation")]
    # first delivery fails: nothing stamped, still pending
    none = alerts.stamp_deliveries(first, first.limit(0), F.current_timestamp())
    assert alerts.notification_outbox(inc, none).count() == 1
    stamps = alerts.stamp_deliveries(first, first, F.current_timestamp())
    assert alerts.notification_outbox(inc, stamps).count() == 0


def test_incident_text(spark):
    rows = [("a<b&c>", dt.datetime(2026, 9, 7, 21, 58, tzinfo=dt.timezone.utc), dt.datetime(2026, 9, 7, 22, 40, tzinfo=dt.timezone.utc)),
            ("r", dt.datetime(2026, 9, 7, 10, 0, tzinfo=dt.timezone.utc), dt.datetime(2026, 9, 7, 16, 20, 59, tzinfo=dt.timezone.utc)),
            ("o", dt.datetime(2026, 3, 30, 23, 0, tzinfo=dt.timezone.utc), None)]
    inc = spark.createDataFrame(rows, "regle string, declenchee_le timestamp, resolue_le timestamp")
    out = {r["regle"]: r for r in alerts.incident_report(inc, as_timestamp("2026-03-31T00:00:00+00:00")).collect()}
    assert out["a<b&c>"]["duration_text"] == "42 min" and out["a<b&c>"]["opened_time"] == "23:58"
    assert out["a<b&c>"]["regle_html"] == "a&lt;b&amp;c&gt;" and out["a<b&c>"]["opened_date"] == "07/09"
    assert out["r"]["minutes"] == 380 and out["r"]["duration_text"] == "6 h 20"
    assert out["o"]["minutes"] == 60 and out["o"]["closed_time"] is None


def test_stream_restart_equals_batch(spark, scratch):
    src = os.path.join(scratch, "readings")
    os.makedirs(src)
    seq = _sequence()
    pdf = pd.DataFrame(seq, columns=["reading_id", "regle", "valeur", "mesure_le"])
    out = os.path.join(scratch, "engine")
    # first half of the readings, then stop; the rest arrives before the restart
    spark.createDataFrame(pdf.iloc[:3], READING_DDL).coalesce(1).write.parquet(os.path.join(src, "part1"))
    run_alert_stream(spark, os.path.join(src, "part1"), out)
    batch = alerts.evaluate_alerts(spark, alerts.rule_evaluations(spark, spark.createDataFrame(seq, READING_DDL)))
    rest = os.path.join(scratch, "rest")
    spark.createDataFrame(pdf.iloc[3:], READING_DDL).coalesce(1).write.parquet(rest)
    for f in os.listdir(rest):
        if f.endswith(".parquet"):
            shutil.copy(os.path.join(rest, f), os.path.join(src, "part1", "zz-" + f))
    found = run_alert_stream(spark, os.path.join(src, "part1"), out)
    cols = ["regle", "severite", "valeur", "seuil", "declenchee_le", "resolue_le"]
    assert sorted(found.collect()) == sorted(batch.select(*cols).collect())


def test_small_files_share_a_batch(spark, scratch):
    """Six files of made-up readings are one micro-batch, or six when only one fits; the incidents are the same."""
    src = os.path.join(scratch, "readings")
    rows = [(i, "fraicheur_frequentation", v, _t(600 * i)) for i, v in enumerate([95.0, 10.0, None, 91.0, 99.0, 5.0])]
    for row in rows:
        spark.createDataFrame([row], READING_DDL).coalesce(1).write.mode("append").parquet(src)
    found = {}
    for batches, limit in ((1, {}), (6, {"batch_bytes": 1})):
        out = os.path.join(scratch, f"engine-{batches}")
        found[batches] = [tuple(r)[2:] for r in run_alert_stream(spark, src, out, **limit).orderBy("declenchee_le").collect()]
        assert len([f for f in os.listdir(os.path.join(out, "_checkpoint", "commits")) if f.isdigit()]) == batches
    assert found[1] == found[6] and [r[0] for r in found[1]] == [95.0, None]


def test_bucketed_scan_equals_across_bucket_sizes(spark):
    # readings every 7 minutes over three days, firing in runs that cross day and hour boundaries
    rows = []
    for i in range(600):
        v = 95.0 if (i // 37) % 2 == 0 else 10.0
        if i % 53 == 0:
            v = None
        rows.append((i, "fraicheur_frequentation", v, _t(7 * i)))
    ev = alerts.rule_evaluations(spark, spark.createDataFrame(rows, READING_DDL))
    cols = ["regle", "declenchee_le", "valeur", "resolue_le"]
    by_day = sorted(alerts.evaluate_alerts(spark, ev, "day").select(*cols).collect())
    by_hour = sorted(alerts.evaluate_alerts(spark, ev, "hour").select(*cols).collect())
    assert by_day == by_hour
    # brute force: walk the readings in order
    expect, open_at = [], None
    for i, _, v, t in rows:
        fires = v is None or v > 90
        if fires and open_at is None:
            open_at = (t, v)
        elif not fires and open_at is not None:
            expect.append((open_at[0], open_at[1], t))
            open_at = None
    if open_at is not None:
        expect.append((open_at[0], open_at[1], None))
    naive = lambda x: x.replace(tzinfo=None) if x else None
    assert [(r["declenchee_le"], r["valeur"], r["resolue_le"]) for r in by_day] == [(naive(a), b, naive(c)) for a, b, c in expect]


def test_any_division_into_batches_gives_the_same_incidents(spark):
    values = [95.0, 10.0, None, 91.0, 5.0, 5.0, 99.0, 98.0, 97.0, 1.0, None]
    rows = [(i, rule, v, _t(400 * (i // 2))) for i, v in enumerate(values) for rule in ("fraicheur_frequentation", "latence_pipeline")]
    readings = spark.createDataFrame(rows, READING_DDL)
    whole = alerts.evaluate_alerts(spark, alerts.rule_evaluations(spark, readings))
    key = lambda r: str(r[:6])
    want = sorted(map(tuple, whole.select("regle", "severite", "valeur", "seuil", "declenchee_le", "resolue_le").collect()), key=key)
    for cuts in ([0, 4, 11], [0, 1, 2, 3, 7, 8, 11]):
        carried, closed = whole.limit(0).select("regle", "severite", "valeur", "seuil", "declenchee_le", "resolue_le"), []
        for a, b in zip(cuts, cuts[1:]):
            found = fold_batch(spark, readings.filter(F.col("reading_id").between(a, b - 1)), carried).checkpoint()
            closed += found.filter("resolue_le is not null").collect()
            carried = found.filter("resolue_le is null")
        assert sorted(map(tuple, closed + carried.collect()), key=key) == want
