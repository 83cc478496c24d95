, calls AS (
    SELECT source, identifiant, collecte_le, motif_rejet IS NULL AS usable, collecte_le > TIMESTAMPTZ '2026-03-24 00:00:00+00' AS recent,
           max(collecte_le) FILTER (motif_rejet IS NULL) OVER (PARTITION BY source, identifiant) AS last_usable
    FROM archive WHERE collecte_le <= TIMESTAMPTZ '2026-03-31 00:00:00+00'
)
SELECT m.steam_appid, m.unified_name, s.source,
       count(*) FILTER (c.recent) AS recent_calls,
       (2000 * count(*) FILTER (c.recent AND c.usable) + count(*) FILTER (c.recent)) // nullif(2 * count(*) FILTER (c.recent), 0) / 10 AS recent_usable_pct,
       (2000 * count(*) FILTER (NOT c.recent AND c.usable) + count(*) FILTER (NOT c.recent)) // nullif(2 * count(*) FILTER (NOT c.recent), 0) / 10 AS earlier_usable_pct,
       max(c.last_usable) AS last_usable,
       count(*) FILTER (NOT c.usable AND (c.last_usable IS NULL OR c.collecte_le > c.last_usable)) AS rejects_since
FROM game_mapping m CROSS JOIN (VALUES ('steam_player_count'), ('steam_appdetails')) s(source)
LEFT JOIN calls c ON c.source = s.source AND c.identifiant = m.steam_appid::VARCHAR
WHERE m.is_active GROUP BY ALL
