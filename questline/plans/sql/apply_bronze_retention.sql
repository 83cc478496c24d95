, aged AS (
    SELECT source, collecte_le, coalesce(strlen(charge), 0) AS size,
           coalesce(collecte_le < CASE source WHEN 'twitch_viewers' THEN TIMESTAMPTZ '2026-03-24 00:00:00+00'
                                              WHEN 'steam_appdetails' THEN TIMESTAMPTZ '2026-03-10 00:00:00+00' END, false) AS old
    FROM archive
)
SELECT source, count(*) FILTER (old), coalesce(sum(size) FILTER (old), 0)::BIGINT,
       count(*) FILTER (NOT old), coalesce(sum(size) FILTER (NOT old), 0)::BIGINT, min(collecte_le) FILTER (NOT old)
FROM aged GROUP BY source
