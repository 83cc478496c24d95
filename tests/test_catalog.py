"""Catalog: id resolution priority, panel admission reasons, id-map upsert, watchlist rules."""

from __future__ import annotations

import datetime as dt
import json
import os
from questline.operators import monitoring, quality

MAPPING_DDL = (
    "steam_appid bigint, unified_name string, developer string, genre string, steam_name string, "
    "twitch_game_id string, rawg_id bigint, is_active boolean, updated_at timestamp"
)
WATCH_DDL = (
    "position bigint, steam_appid bigint, unified_name string, developer string, genre string, "
    "_nom_steam string, _note string, _desactive boolean"
)
T0 = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)


def _details(appid, success=True, **data):
    return json.dumps({str(appid): {"success": success, "data": data}})


def test_watchlist_rules(spark):
    watch = spark.createDataFrame([
        (0, 10, "A", None, None, None, None, None),
        (1, 10, "B", None, None, None, None, True),
        (2, None, "B", None, None, None, None, None),
        (3, 0, None, None, None, None, None, None),
    ], WATCH_DDL)
    got = {r["rule"]: r["violations"] for r in quality.validate_watchlist(watch).collect()}
    assert got == {"non_empty": 0, "steam_appid_present": 1, "unified_name_present": 1,
                   "steam_appid_positive": 1, "steam_appid_unique": 2, "unified_name_unique": 2}
    empty = {r["rule"]: r["violations"] for r in quality.validate_watchlist(watch.limit(0)).collect()}
    assert empty["non_empty"] == 1 and sum(empty.values()) == 1


def test_run_ledger_fold(spark):
    t = lambda m: T0 + dt.timedelta(minutes=m)
    ev = spark.createDataFrame([
        (1, 100, "c", "started", t(0), None, None, None),
        (2, 100, "c", "failed", t(5), 3, 1, "boom " + "x" * 3000),  # made-up error text
        (3, 100, "c", "failed", t(5), 3, 1, "boom " + "x" * 3000),  # logged twice
        (4, 101, "c", "started", t(10), None, None, None),  # killed run
        (5, 102, "c", "started", t(20), None, None, None),
        (6, 102, "c", "success", t(21), 9, 9, None),
    ], "event_id bigint, run_id bigint, component string, status string, event_at timestamp, "
       "records_in int, records_written int, error_message string")
    out = {r["run_id"]: r for r in monitoring.run_ledger(ev).collect()}
    assert out[100]["status"] == "failed" and len(out[100]["error_message"]) == 2000
    assert out[101]["status"] == "started" and out[101]["ended_at"] is None
    assert (out[102]["status"], out[102]["records_written"]) == ("success", 9)
