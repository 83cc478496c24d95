"""Stream ingestion: restart and replay give the batch rows; jobs rerun without duplicates."""

from __future__ import annotations

import datetime as dt
import json
import os

from questline.operators import events
from questline.sources.tables import stream_path
from questline.streaming.ingest import IngestPaths, run_ingestion

MAPPING_DDL = (
    "steam_appid bigint, unified_name string, developer string, genre string, steam_name string, "
    "twitch_game_id string, rawg_id bigint, is_active boolean, updated_at timestamp"
)
T0 = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)


def _msg(offset, appid, count, collected, broker_delay_s, partition=0, topic="steam.player_count", extra=None):
    body = {"steam_appid": appid, "unified_name": "Made-up Title", "player_count": count,
            "collected_at": collected.isoformat()}
    if extra:
        body.update(extra)
    return (topic, partition, offset, str(appid), json.dumps(body), collected + dt.timedelta(seconds=broker_delay_s))


def _messages():
    # made-up events: duplicates (same key, later offset, other count), a late event,
    # a truncated body, a negative count and an unknown title
    t = [T0 + dt.timedelta(minutes=15 * i) for i in range(6)]
    rows = [
        _msg(0, 1, 10, t[0], 5),
        _msg(1, 2, 20, t[0], 6),
        _msg(2, 1, 11, t[1], 5),
        _msg(3, 1, 99, t[0], 900),  # re-sent with another count: the first stays
        _msg(4, 3, 5, t[2], 7),  # unknown title
        _msg(5, 2, -4, t[2], 7),  # negative count
        ("steam.player_count", 0, 6, "2", '{"steam_appid": 2, "player_c', T0 + dt.timedelta(hours=1)),
        _msg(7, 2, 21, t[3], 8),
        _msg(8, 1, 12, t[0] - dt.timedelta(days=2), 3 * 86400),  # two days late
        _msg(9, 2, 21, t[3], 1000),  # exact re-send
        _msg(0, 1, 7, t[4], 4, topic="twitch.viewer_count", extra={"twitch_game_id": "77", "viewer_count": 7, "stream_count": 1}),
        _msg(1, 1, 0, t[5], 4, topic="twitch.viewer_count", extra={"viewer_count": 0, "stream_count": 0}),  # no twitch id
    ]
    return rows


def _mapping(spark):
    return spark.createDataFrame(
        [(1, "A", None, None, None, "77", None, True, T0), (2, "B", None, None, None, None, None, False, T0)], MAPPING_DDL
    )


def _files_into(folder, sub, dest):
    import shutil

    for f in sorted(os.listdir(os.path.join(folder, sub))):
        if f.endswith(".parquet"):
            shutil.copy(os.path.join(folder, sub, f), os.path.join(dest, f"{sub}-{f}"))


def test_platform_reads_written_silver(spark, data_dir, scratch):
    from questline.plans.platform import Platform

    folder = os.path.join(data_dir, "sf0.001")
    derived = Platform(spark, folder)
    paths = IngestPaths(os.path.join(scratch, "silver"))
    run_ingestion(spark, stream_path(folder, "topic_messages"), derived.mapping, paths)
    written = Platform(spark, folder, silver=paths.root)
    cols = ["steam_appid", "day", "avg_player_count", "max_player_count", "min_player_count", "samples"]
    assert sorted(written.player_figures.select(*cols).collect()) == sorted(derived.player_figures.select(*cols).collect())
