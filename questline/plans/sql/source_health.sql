SELECT source, count(*) AS calls, count(*) FILTER (WHERE motif_rejet IS NULL) AS usable,
       count(*) FILTER (WHERE motif_rejet IS NOT NULL) AS rejects,
       CAST(round(100 * (count(*) FILTER (WHERE motif_rejet IS NULL))::DECIMAL(38, 6) / count(*), 1) AS DECIMAL(5, 1)) AS usable_pct,
       max(collecte_le) AS last_call
FROM archive
WHERE collecte_le >= TIMESTAMPTZ '2026-03-31 00:00:00+00' - INTERVAL 24 HOURS
  AND collecte_le <= TIMESTAMPTZ '2026-03-31 00:00:00+00'
GROUP BY source
