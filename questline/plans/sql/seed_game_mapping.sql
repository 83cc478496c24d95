WITH e AS (
    SELECT * FROM watchlist
    WHERE NOT coalesce(_desactive, false) AND steam_appid > 0 AND unified_name IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY steam_appid ORDER BY position DESC) = 1
)
SELECT coalesce(m.steam_appid, e.steam_appid) AS steam_appid,
       CASE WHEN e.steam_appid IS NOT NULL THEN e.unified_name ELSE m.unified_name END AS unified_name,
       CASE WHEN e.steam_appid IS NOT NULL THEN e.developer ELSE m.developer END AS developer,
       CASE WHEN e.steam_appid IS NOT NULL THEN e.genre ELSE m.genre END AS genre,
       CASE WHEN e.steam_appid IS NOT NULL THEN coalesce(e._nom_steam, m.steam_name) ELSE m.steam_name END AS steam_name,
       m.twitch_game_id, m.rawg_id, coalesce(m.is_active, true) AS is_active,
       CASE WHEN e.steam_appid IS NOT NULL THEN TIMESTAMPTZ '2026-03-31 00:00:00+00' ELSE m.updated_at END AS updated_at
FROM game_mapping m FULL OUTER JOIN e ON m.steam_appid = e.steam_appid
