WITH v(rule, violations) AS (
    SELECT 'non_empty', CASE WHEN (SELECT count(*) FROM watchlist) = 0 THEN 1 ELSE 0 END
    UNION ALL SELECT 'steam_appid_present', count(*) FROM watchlist WHERE steam_appid IS NULL
    UNION ALL SELECT 'unified_name_present', count(*) FROM watchlist WHERE unified_name IS NULL
    UNION ALL SELECT 'steam_appid_positive', count(*) FROM watchlist WHERE steam_appid <= 0
    UNION ALL SELECT 'steam_appid_unique', count(*) FROM watchlist
        WHERE steam_appid IN (SELECT steam_appid FROM watchlist WHERE steam_appid IS NOT NULL GROUP BY 1 HAVING count(*) > 1)
    UNION ALL SELECT 'unified_name_unique', count(*) FROM watchlist
        WHERE unified_name IN (SELECT unified_name FROM watchlist WHERE unified_name IS NOT NULL GROUP BY 1 HAVING count(*) > 1)
)
SELECT rule, violations::BIGINT AS violations, violations = 0 AS passed FROM v
