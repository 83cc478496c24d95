"""Figures about live audiences on small hand-built tables."""

from __future__ import annotations

import datetime as dt

import pytest

from questline.operators import audience


def test_lead_of_a_side_without_change_has_no_correlation(spark):
    """Made-up titles: the players of title 1 follow its audience a day later, the audience of title 2 never changes."""
    day = lambda n: dt.date(2026, 3, n)
    seen = [3.0, 9.0, 4.0, 8.0, 5.0]
    viewers = [(1, day(n + 1), v) for n, v in enumerate(seen)] + [(2, day(n + 1), 7.0) for n in range(5)]
    players = [(t, day(n + 2), 10 * v) for t in (1, 2) for n, v in enumerate(seen)]
    found = audience.audience_lead(
        spark.createDataFrame(players, "steam_appid bigint, day date, avg_player_count double"),
        spark.createDataFrame(viewers, "steam_appid bigint, day date, avg_viewer_count double"),
        spark.createDataFrame([(1, "one"), (2, "two")], "steam_appid bigint, unified_name string"),
    )
    rows = {(r.steam_appid, r.lag_days): (r.pairs, r.correlation) for r in found.collect()}
    assert len(rows) == 30
    assert rows[1, 1] == (5, pytest.approx(1.0))
    assert rows[1, 4] == (2, None) and rows[1, -7] == (0, None)
    assert rows[2, 1] == (5, None) and rows[2, 0] == (4, None)
