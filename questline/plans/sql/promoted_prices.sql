SELECT CAST(row_number() OVER (ORDER BY p.collected_at DESC, d.unified_name, p.price, p.steam_appid) AS INTEGER) AS position,
       d.unified_name, p.steam_appid, p.price, p.currency, p.collected_at
FROM price_facts p JOIN dim d ON d.game_id = p.game_id
WHERE p.promotion_flag
ORDER BY p.collected_at DESC, d.unified_name, p.price, p.steam_appid LIMIT 3
