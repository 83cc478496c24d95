"""DuckDB reference SQL for the queries whose result SQL can state.

Each ``sql/<query>.sql`` holds the query's final part; files starting with
``_`` hold shared common table expressions (stored events, Bronze archive,
Gold tables, alert rules and incidents), chained in front of the queries that
need them. Tables are DuckDB views named after the input tables; instants
are UTC.
"""

from __future__ import annotations

from pathlib import Path

_DIR = Path(__file__).with_name("sql")

_EVENTS = ["_stored_events.sql"]
_ARCHIVE = ["_archive.sql"]
_GOLD = ["_stored_events.sql", "_archive.sql", "_gold.sql"]
_RULES = ["_rules.sql"]
_RUNS = ["_runs.sql"]
_MONITOR = _GOLD + _RUNS + _RULES + ["_indicators.sql"]

# Shared expressions each query needs, in order.
_PREFIXES = {
    "ingest_events_stream": _EVENTS,
    "daily_player_stats": _EVENTS,
    "daily_viewer_stats": _EVENTS,
    "hourly_volume": _EVENTS,
    "latency": _EVENTS,
    "completeness": _EVENTS,
    "archive_responses": _ARCHIVE,
    "decode_player_counts": _ARCHIVE,
    "decode_prices": _ARCHIVE,
    "decode_audience": _ARCHIVE,
    "collect_prices": _ARCHIVE,
    "collect_player_counts": _ARCHIVE,
    "collect_viewer_counts": _ARCHIVE,
    "streaming_daily_player_stats": _EVENTS,
    "source_health": _ARCHIVE,
    "reject_reasons": _ARCHIVE,
    "panel_validity": _ARCHIVE,
    "apply_bronze_retention": _ARCHIVE,
    "replay_bronze": _ARCHIVE,
    "reconcile_bronze_silver": _EVENTS + _ARCHIVE,
    "freshness": _EVENTS + _ARCHIVE,
    "merge_dim_games": _GOLD,
    "promote_gold": _GOLD,
    "promote_gold_day": _GOLD,
    "promote_prices": _GOLD,
    "rolling_player_average": _GOLD,
    "daily_genre_ranking": _GOLD,
    "genre_leaderboard": _GOLD,
    "popularity_dashboard": _GOLD,
    "top_popularity": _GOLD,
    "promoted_prices": _GOLD,
    "gold_lag": _GOLD,
    "table_volumes": _GOLD,
    "promotion_gates": _GOLD,
    "gold_integrity": _GOLD,
    "rule_evaluations": _RULES,
    "streaming_alert_lifecycle": _RULES,
    "open_alerts": _RULES,
    "recent_alerts": _RULES,
    "review_alert_thresholds": _RULES,
    "notify_alert_changes": _RULES,
    "incident_report": _RULES,
    "build_panel": ["_panel.sql"],
    "panel_profile": ["_panel.sql"],
    "quarantine_invalid_events": _EVENTS,
    "duplicate_counts": _EVENTS,
    "ingestion_gate": _EVENTS + _RUNS,
    "supervision_metrics": _MONITOR,
    "metrics_from_summaries": _MONITOR,
    "promote_by_offsets": _GOLD,
    "maintain_ingestion_summaries": _EVENTS,
    "audience_peaks": _EVENTS,
    "audience_lead": _GOLD,
    "audience_languages": _ARCHIVE,
    "game_market_sheet": _GOLD,
    "trace_daily_figures": _GOLD,
    "platform_status": _MONITOR,
    "supervision_heartbeat": _MONITOR,
}


# Queries that reach the rows of another one by a shorter way.
_SAME_ROWS = {"leaderboard_from_tails": "genre_leaderboard"}


def _strip_comments(text: str) -> str:
    return "\n".join(line for line in text.splitlines() if not line.lstrip().startswith("--"))


def reference_sql() -> dict[str, str]:
    """Query name -> complete DuckDB SQL text."""
    out = {}
    for f in sorted(_DIR.glob("*.sql")):
        if f.name.startswith("_"):
            continue
        body = _strip_comments(f.read_text()).strip()
        parts = [_strip_comments((_DIR / p).read_text()).strip() for p in _PREFIXES.get(f.stem, [])]
        if parts:
            out[f.stem] = "WITH " + ",\n".join(parts) + "\n" + body
        else:
            out[f.stem] = body
    return out | {name: out[other] for name, other in _SAME_ROWS.items()}
