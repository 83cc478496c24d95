SELECT max(day) AS last_day,
       (SELECT count(*) FROM facts WHERE day = (SELECT max(day) FROM facts)) AS rows_last_day,
       (SELECT count(*) FROM dim) AS dimension_games,
       CAST(DATE '2026-03-31' - max(day) AS INTEGER) AS lag_days
FROM facts
