"""Pipeline monitoring: the run ledger and the health indicators.

Indicators are global aggregates over time-bounded slices of the feeds
(``as_of`` is a literal, folded into the scan filters). Each indicator is one
row; empty inputs still give their row with NULL figures and zero counts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from questline.functions.numeric import half_up_ratio, half_up_scaled
from questline.functions.text import truncate

ERROR_CHARS = 2000
END_STATUSES = ("success", "failed")

# Components expected to run, with their own look-back in hours.
EXPECTED_COMPONENTS = [
    ("steam_producer", 24),
    ("kafka_to_postgres", 24),
    ("steam_prices", 26),
    ("snowpark_promotion", 26),
]

ALERT_ENGINE = "moteur_alertes"
MONITOR_SILENT_MINUTES = 45
IDLE_HOURS = 26


def _hours(n: int) -> Column:
    return F.expr(f"INTERVAL {n} HOURS")


def run_ledger(run_events: DataFrame) -> DataFrame:
    """One row per run: first start, and the latest end event's status, times and counters.

    Copies of an event under another id carry the same values, so they cannot
    change the fold. A run without end event stays ``started``.
    """
    is_end = F.col("status").isin(*END_STATUSES)
    end = F.struct(
        F.col("status").alias("status"),
        F.col("event_at").alias("ended_at"),
        F.col("records_in").alias("records_in"),
        F.col("records_written").alias("records_written"),
        F.col("error_message").alias("error_message"),
    )
    agg = run_events.groupBy("run_id").agg(
        F.min("component").alias("component"),
        F.min(F.when(F.col("status") == "started", F.col("event_at"))).alias("started_at"),
        F.max_by(F.when(is_end, end), F.when(is_end, F.struct("event_at", "event_id"))).alias("_end"),
    )
    return agg.select(
        "run_id",
        "component",
        F.coalesce(F.col("_end.status"), F.lit("started")).alias("status"),
        "started_at",
        F.col("_end.ended_at").alias("ended_at"),
        F.col("_end.records_in").alias("records_in"),
        F.col("_end.records_written").alias("records_written"),
        truncate(F.col("_end.error_message"), ERROR_CHARS).alias("error_message"),
    )


def _started_within(as_of: Column, hours: int) -> Column:
    return (F.col("started_at") > as_of - _hours(hours)) & (F.col("started_at") <= as_of)


def reliability(ledger: DataFrame, as_of: Column) -> DataFrame:
    """Per component over 24 h: runs, outcomes, success rate, mean duration, last start."""
    runs = ledger.filter(_started_within(as_of, 24))
    dur = F.when(F.col("ended_at").isNotNull(), F.unix_micros("ended_at") - F.unix_micros("started_at"))
    agg = runs.groupBy("component").agg(
        F.count(F.lit(1)).alias("runs"),
        F.count_if(F.col("status") == "success").alias("successes"),
        F.count_if(F.col("status") == "failed").alias("failures"),
        F.count_if(F.col("status") == "started").alias("unfinished"),
        F.sum(dur).alias("_dur"),
        F.count(dur).alias("_ended"),
        F.max("started_at").alias("last_start"),
    )
    return agg.select(
        "component",
        "runs",
        "successes",
        "failures",
        "unfinished",
        half_up_ratio("successes", "runs", 1, 5).alias("success_pct"),
        half_up_scaled("_dur", "_ended * 1000000", 2, 1, 14).alias("mean_duration_s"),
        "last_start",
    )


def silent_components(spark: SparkSession, ledger: DataFrame, as_of: Column) -> DataFrame:
    """Expected components with no run started inside their own look-back window."""
    expected = spark.createDataFrame(EXPECTED_COMPONENTS, "component string, window_hours int")
    last = ledger.filter(F.col("started_at") <= as_of).groupBy("component").agg(F.max("started_at").alias("last_start"))
    j = expected.join(last, "component", "left")
    silent = F.col("last_start").isNull() | (
        F.col("last_start") <= as_of - F.make_dt_interval(hours=F.col("window_hours"))
    )
    return j.filter(silent).select("component", "window_hours", "last_start")


def failed_runs(ledger: DataFrame, as_of: Column) -> DataFrame:
    """Runs that failed, started within the 24 h before ``as_of``."""
    return ledger.filter(_started_within(as_of, 24) & (F.col("status") == "failed"))


def _age_minutes(age_micros: str) -> Column:
    return half_up_scaled(age_micros, "60000000", 1, 1, 12)


def feed_freshness(feed: DataFrame, name: str, as_of: Column) -> DataFrame:
    """Last sample, its age in minutes and 24 h volume of one feed (``collected_at``)."""
    rows = feed.filter(F.col("collected_at") <= as_of)
    agg = rows.agg(
        F.max("collected_at").alias("last_sample"),
        F.count_if(F.col("collected_at") > as_of - _hours(24)).alias("events_24h"),
    )
    aged = agg.select("last_sample", "events_24h", (F.unix_micros(as_of) - F.unix_micros("last_sample")).alias("_age_us"))
    return aged.select(F.lit(name).alias("feed"), "last_sample", _age_minutes("_age_us").alias("age_minutes"), "events_24h")


def freshness(players: DataFrame, prices: DataFrame, as_of: Column) -> DataFrame:
    """Both monitored feeds: players (``frequentation``) and prices (``tarification``)."""
    return feed_freshness(players, "frequentation", as_of).unionByName(feed_freshness(prices, "tarification", as_of))


def completeness(mapping: DataFrame, players: DataFrame, as_of: Column) -> DataFrame:
    """Active titles expected versus distinct titles sampled in 24 h (inactive ones count too)."""
    expected = mapping.agg(F.count_if(F.col("is_active")).alias("expected"))
    seen = (
        players.filter((F.col("collected_at") > as_of - _hours(24)) & (F.col("collected_at") <= as_of))
        .select("steam_appid")
        .distinct()
        .agg(F.count(F.lit(1)).alias("collected"))
    )
    return expected.crossJoin(seen).select(
        "expected",
        "collected",
        (F.col("expected") - F.col("collected")).alias("missing"),
        half_up_ratio("collected", "expected", 1, 7).alias("completion_pct"),
    )


def ingestion_gate(players: DataFrame, viewers: DataFrame, ledger: DataFrame, as_of: Column) -> DataFrame:
    """Recent writes (10 min window on ingestion time), player freshness and runs of both components."""
    start = as_of - F.expr("INTERVAL 10 MINUTES")

    def in_window(c: str) -> Column:
        return (F.col(c) >= start) & (F.col(c) <= as_of)

    p = players.agg(F.count_if(in_window("ingested_at")).alias("player_rows"))
    v = viewers.agg(F.count_if(in_window("ingested_at")).alias("viewer_rows"))
    age = feed_freshness(players, "frequentation", as_of).select("age_minutes")
    runs = ledger.agg(
        F.count_if(in_window("started_at") & (F.col("component") == "steam_producer")).alias("producer_runs"),
        F.count_if(in_window("started_at") & (F.col("component") == "kafka_to_postgres")).alias("consumer_runs"),
    )
    out = p.crossJoin(v).crossJoin(age).crossJoin(runs)
    passed = (
        (F.col("player_rows") > 0)
        & F.coalesce(F.col("age_minutes") <= 90, F.lit(False))
        & (F.col("producer_runs") > 0)
        & (F.col("consumer_runs") > 0)
    )
    return out.withColumn("passed", passed)


def band(value: Column, critical: Column, warning: Column) -> Column:
    """``inconnu`` for NULL, then ``critique``, ``avertissement`` or ``nominal``."""
    return (
        F.when(value.isNull(), F.lit("inconnu"))
        .when(critical, F.lit("critique"))
        .when(warning, F.lit("avertissement"))
        .otherwise(F.lit("nominal"))
    )


def platform_status(
    age_minutes: DataFrame, completion: DataFrame, p95: DataFrame, lag: DataFrame, open_incidents: DataFrame
) -> DataFrame:
    """Five status lines from one-row indicator frames, each with its state band.

    ``open_incidents`` holds the open incidents (``severite`` column).
    """
    v = F.col("valeur")
    fresh = age_minutes.select(F.lit("Fraicheur frequentation").alias("element"), F.col("age_minutes").cast("double").alias("valeur"))
    fresh = fresh.withColumn("etat", band(v, v > 90, v > 45))
    comp = completion.select(F.lit("Completude de la collecte").alias("element"), F.col("completion_pct").cast("double").alias("valeur"))
    comp = comp.withColumn("etat", band(v, v < 80, v < 100))
    lat = p95.select(F.lit("Latence du pipeline (p95)").alias("element"), F.col("p95_s").cast("double").alias("valeur"))
    lat = lat.withColumn("etat", band(v, v > 300, v > 60))
    gl = lag.select(F.lit("Retard de l entrepot Gold").alias("element"), F.col("lag_days").cast("double").alias("valeur"))
    gl = gl.withColumn("etat", band(v, v > 1, v == 1))
    alerts = open_incidents.agg(
        F.count(F.lit(1)).cast("double").alias("valeur"),
        F.count_if(F.col("severite") == "critique").alias("_crit"),
    ).select(
        F.lit("Alertes ouvertes").alias("element"),
        "valeur",
        F.when(F.col("_crit") > 0, F.lit("critique"))
        .when(F.col("valeur") > 0, F.lit("avertissement"))
        .otherwise(F.lit("nominal"))
        .alias("etat"),
    )
    return fresh.unionByName(comp).unionByName(lat).unionByName(gl).unionByName(alerts)


def monitor_state(ledger: DataFrame, as_of: Column) -> DataFrame:
    """One ``moniteur`` row: the alert engine is ``muet`` if it never started or its last start is over 45 whole minutes old."""
    last = ledger.filter((F.col("component") == ALERT_ENGINE) & (F.col("started_at") <= as_of)).agg(
        F.max("started_at").alias("_last")
    )
    minutes = F.floor((F.unix_micros(as_of) - F.unix_micros(F.col("_last"))) / F.lit(60_000_000))
    state = F.when(F.col("_last").isNull() | (minutes > MONITOR_SILENT_MINUTES), F.lit("muet")).otherwise(F.lit("actif"))
    return last.select(F.lit("moniteur").alias("section"), F.lit(ALERT_ENGINE).alias("name"), state.alias("state"))


def idle_components(ledger: DataFrame, as_of: Column) -> DataFrame:
    """Components of the whole ledger whose latest start is at least 26 h before ``as_of``."""
    last = ledger.groupBy("component").agg(F.max("started_at").alias("_last"))
    return last.filter(F.col("_last") <= as_of - _hours(IDLE_HOURS)).select(
        F.lit("inactif").alias("section"), F.col("component").alias("name"), F.lit("inactif").alias("state")
    )
