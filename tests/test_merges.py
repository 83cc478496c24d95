"""Merges keep what they do not touch, in a session with Spark's own overwrite mode."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from questline.operators import analytics
from questline.plans import gold
from questline.plans.platform import Platform
from questline.sources.lake import overwrite_table, read_or_none
from questline.sources.runlog import RunLog
from questline.streaming.ingest import IngestPaths, run_ingestion, stored_table


@pytest.fixture()
def static_overwrite(spark):
    """The mode that sessions have unless told otherwise."""
    before = spark.conf.get("spark.sql.sources.partitionOverwriteMode")
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "static")
    yield
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", before)


def test_promoting_a_day_keeps_the_other(spark, data_dir, scratch, static_overwrite):
    paths = gold.GoldPaths(scratch)
    platform = Platform(spark, os.path.join(data_dir, "sf0.001"))
    for day in ("2026-03-28", "2026-03-29"):
        gold.promote(spark, platform, paths, day=day, strict=False)
    days = {str(r["day"]) for r in spark.read.parquet(paths.popularity).select("day").distinct().collect()}
    assert days == {"2026-03-28", "2026-03-29"}


def test_failed_replacement_keeps_the_table(spark, scratch):
    path = os.path.join(scratch, "dim")
    overwrite_table(spark, path, spark.range(3))
    with pytest.raises(Exception, match="broken on purpose"):
        overwrite_table(spark, path, spark.range(2).select(F.raise_error(F.lit("broken on purpose")).cast("bigint").alias("id")))
    assert read_or_none(spark, path).count() == 3
    assert overwrite_table(spark, path, read_or_none(spark, path).filter("id > 0")) == 2
    os.rename(path, path + ".replaced-1")
    with pytest.raises(FileNotFoundError):
        read_or_none(spark, path)


def test_unreadable_table_is_not_taken_for_a_new_one(spark, scratch):
    path = os.path.join(scratch, "torn")
    os.makedirs(path)
    with open(os.path.join(path, "part-0.parquet"), "w") as f:
        f.write("not a table")
    with pytest.raises(Exception):
        read_or_none(spark, path).count()


def test_earliest_message_wins_in_any_batch(spark, scratch):
    at = dt.datetime(2026, 3, 5, 12)
    value = '{"steam_appid": 1, "unified_name": "A", "player_count": %d, "collected_at": "2026-03-05T10:00:00+00:00"}'
    ddl = "topic string, partition int, offset bigint, key string, value string, timestamp timestamp"
    mapping = spark.createDataFrame([(1, "A", True)], "steam_appid bigint, unified_name string, is_active boolean")
    paths, topic = IngestPaths(os.path.join(scratch, "out")), os.path.join(scratch, "topic")
    for offset, count in ((7, 99), (3, 10), (5, 50)):
        row = ("steam.player_count", 0, offset, "1", value % count, at + dt.timedelta(minutes=offset))
        spark.createDataFrame([row], ddl).write.mode("append").parquet(topic)
        run_ingestion(spark, topic, mapping, paths)
    assert [r["count"] for r in stored_table(spark, paths).collect()] == [10]


def test_run_log_counts_beyond_32_bits(spark, scratch):
    log = RunLog(spark, os.path.join(scratch, "runs"))
    log.finish(log.start("job"), "job", True, records_in=3_000_000_000)
    assert spark.read.parquet(log.path).agg(F.max("records_in")).first()[0] == 3_000_000_000


def test_viewers_per_player(spark):
    facts = spark.sql("""SELECT game_id, 1L AS steam_appid, DATE'2026-03-01' AS day, CAST(p AS DECIMAL(12,2)) AS avg_player_count, CAST(v AS DECIMAL(12,2)) AS avg_viewer_count
        FROM VALUES ('a', 544, 7408), ('b', 76154, 3959), ('c', 0, 5), ('d', 10, 0), ('e', 10, NULL) AS t(game_id, p, v)""")
    dim = facts.select("game_id", F.lit("name").alias("unified_name"), F.lit(None).cast("string").alias("genre"))
    found = {r["game_id"]: r["viewers_per_player"] for r in analytics.viewers_per_player(facts, dim).collect()}
    assert {k: None if v is None else float(v) for k, v in found.items()} == {"a": 13.62, "b": 0.05, "c": None, "d": 0.0}


def test_promotion_effect(spark):
    facts = spark.sql("""SELECT g AS game_id, CAST(d AS DATE) AS day, CAST(p AS DECIMAL(12,2)) AS avg_player_count
        FROM VALUES ('a', '2026-03-01', 300), ('a', '2026-03-02', 100), ('a', '2026-03-03', 900), ('b', '2026-03-01', 5) AS t(g, d, p)""")
    prices = spark.sql("""SELECT g AS game_id, CAST(t AS TIMESTAMP) AS collected_at, f AS promotion_flag
        FROM VALUES ('a', '2026-03-01 10:00:00', true), ('a', '2026-03-01 11:00:00', false), ('a', '2026-03-02 10:00:00', false), ('b', '2026-03-01 10:00:00', true) AS t(g, t, f)""")
    dim = spark.sql("SELECT 'a' AS game_id, 1L AS steam_appid, 'A' AS unified_name")
    rows = analytics.promotion_effect(facts, prices, dim).collect()
    assert [tuple(r) for r in rows] == [("a", 1, "A", 1, 1, 300.0, 100.0, 200.0)]


def test_compacted_log_keeps_every_event_once(spark, scratch):
    log = RunLog(spark, os.path.join(scratch, "runs"))
    names = lambda: {f for f in os.listdir(log.path) if f.endswith(".parquet")}
    for component in ("a", "b", "c"):
        with log.run(component):
            pass
    events, before = sorted(log.events().collect()), names()
    assert (len(events), len(before)) == (6, 6)
    reader = log.events()  # has listed the small files
    assert log.compact() == 6
    assert before < names() and sorted(reader.collect()) == sorted(log.events().collect()) == events
    with log.run("d"):
        pass
    assert log.compact() == 3  # the gathered file and two new ones
    assert not before & names() and len(names()) == 4
    assert len(log.events().collect()) == log.events().count() == 8
    log.compact()
    assert log.compact() == 0 and len(names()) == 1 and log.events().count() == 8
