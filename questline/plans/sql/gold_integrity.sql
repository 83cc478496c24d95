, c(check_name, violations) AS (
    SELECT 'null_name', count(*) FROM dim WHERE unified_name IS NULL
    UNION ALL SELECT 'duplicate_appid', count(*) FROM (SELECT steam_appid FROM dim GROUP BY steam_appid HAVING count(*) > 1)
    UNION ALL SELECT 'price_not_positive', count(*) FROM price_facts WHERE price <= 0
    UNION ALL SELECT 'orphan_popularity', count(*) FROM facts f WHERE f.game_id NOT IN (SELECT game_id FROM dim)
    UNION ALL SELECT 'orphan_prices', count(*) FROM price_facts p WHERE p.game_id NOT IN (SELECT game_id FROM dim)
    UNION ALL SELECT 'duplicate_grain', count(*) FROM (SELECT game_id, day FROM facts GROUP BY ALL HAVING count(*) > 1)
    UNION ALL SELECT 'negative_average', count(*) FROM facts WHERE avg_player_count < 0
    UNION ALL SELECT 'score_out_of_range', count(*) FROM dim
        WHERE metacritic_score IS NOT NULL AND (metacritic_score < 0 OR metacritic_score > 100)
)
SELECT check_name AS "check", violations::BIGINT AS violations, CASE WHEN violations = 0 THEN 'PASS' ELSE 'FAIL' END AS status FROM c
