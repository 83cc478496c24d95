WITH cand AS (SELECT * FROM game_mapping WHERE is_active AND twitch_game_id IS NULL),
cat AS (SELECT twitch_game_id, name, nullif(regexp_replace(lower(name), '[^a-z0-9]', '', 'g'), '') AS n FROM twitch_catalog),
c AS (SELECT *, nullif(regexp_replace(lower(unified_name), '[^a-z0-9]', '', 'g'), '') AS nu,
             nullif(regexp_replace(lower(steam_name), '[^a-z0-9]', '', 'g'), '') AS ns FROM cand),
hits AS (
    SELECT c.steam_appid, 1 AS p, 'unified_exact' AS test, t.twitch_game_id FROM c JOIN cat t ON t.name = c.unified_name
    UNION ALL SELECT c.steam_appid, 2, 'unified_normalised', t.twitch_game_id FROM c JOIN cat t ON t.n = c.nu
    UNION ALL SELECT c.steam_appid, 3, 'store_exact', t.twitch_game_id FROM c JOIN cat t ON t.name = c.steam_name
    UNION ALL SELECT c.steam_appid, 4, 'store_normalised', t.twitch_game_id FROM c JOIN cat t ON t.n = c.ns
),
best AS (
    SELECT steam_appid, test, twitch_game_id FROM hits
    QUALIFY row_number() OVER (PARTITION BY steam_appid ORDER BY p, TRY_CAST(twitch_game_id AS DECIMAL(38, 0)), twitch_game_id) = 1
)
SELECT m.steam_appid, m.unified_name, m.steam_name, coalesce(b.twitch_game_id, m.twitch_game_id) AS twitch_game_id,
       b.test AS resolved_by
FROM game_mapping m LEFT JOIN best b USING (steam_appid)
