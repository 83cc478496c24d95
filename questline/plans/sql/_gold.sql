-- Gold: daily aggregates, merged game dimension, popularity and price facts.
daily_p AS (
    SELECT steam_appid, (collected_at AT TIME ZONE 'UTC')::DATE AS day,
           sum(count) AS total, count(*) AS n, max(count) AS mx
    FROM stored WHERE target = 'player_count_events' AND steam_appid IN (SELECT steam_appid FROM game_mapping)
    GROUP BY ALL
),
daily_v AS (
    SELECT steam_appid, (collected_at AT TIME ZONE 'UTC')::DATE AS day,
           sum(count) AS total, count(*) AS n, max(count) AS mx
    FROM stored WHERE target = 'viewer_count_events' AND steam_appid IN (SELECT steam_appid FROM game_mapping)
    GROUP BY ALL
),
src AS (SELECT * FROM game_mapping WHERE is_active),
new_ids AS (
    SELECT s.*, md5('game|' || s.steam_appid::VARCHAR) AS h
    FROM src s WHERE NOT EXISTS (SELECT 1 FROM dim_games d WHERE d.steam_appid = s.steam_appid)
),
dim AS (
    SELECT d.game_id,
           CASE WHEN s.steam_appid IS NULL THEN d.unified_name ELSE s.unified_name END AS unified_name,
           CASE WHEN s.steam_appid IS NULL THEN d.genre ELSE s.genre END AS genre,
           CASE WHEN s.steam_appid IS NULL THEN d.developer ELSE s.developer END AS developer,
           d.release_date, d.metacritic_score, d.critical_tier, d.steam_appid,
           CASE WHEN s.steam_appid IS NULL THEN d.twitch_game_id ELSE s.twitch_game_id END AS twitch_game_id,
           d.gog_slug, d.rawg_id,
           CASE WHEN s.steam_appid IS NULL THEN d.gold_loaded_at ELSE TIMESTAMPTZ '2026-03-31 00:00:00+00' END AS gold_loaded_at
    FROM dim_games d LEFT JOIN src s ON d.steam_appid = s.steam_appid
    UNION ALL
    SELECT substr(h, 1, 8) || '-' || substr(h, 9, 4) || '-' || substr(h, 13, 4) || '-' || substr(h, 17, 4) || '-' || substr(h, 21, 12),
           unified_name, genre, developer, NULL::DATE, NULL::SMALLINT, NULL::VARCHAR, steam_appid, twitch_game_id,
           NULL::VARCHAR, rawg_id, TIMESTAMPTZ '2026-03-31 00:00:00+00'
    FROM new_ids
),
facts AS (
    SELECT d.game_id, p.steam_appid, p.day,
           CAST(round(p.total::DECIMAL(38, 6) / p.n, 2) AS DECIMAL(12, 2)) AS avg_player_count,
           CAST(p.mx AS INTEGER) AS max_player_count,
           CAST(round(v.total::DECIMAL(38, 6) / v.n, 2) AS DECIMAL(12, 2)) AS avg_viewer_count,
           CAST(v.mx AS INTEGER) AS max_viewer_count
    FROM daily_p p JOIN dim d ON d.steam_appid = p.steam_appid
    LEFT JOIN daily_v v ON v.steam_appid = p.steam_appid AND v.day = p.day
),
store AS (
    SELECT substr(h, 1, 8) || '-' || substr(h, 9, 4) || '-' || substr(h, 13, 4) || '-' || substr(h, 17, 4) || '-' || substr(h, 21, 12) AS store_id
    FROM (SELECT md5('store|Steam') AS h)
),
price_facts AS (
    SELECT substr(h, 1, 8) || '-' || substr(h, 9, 4) || '-' || substr(h, 13, 4) || '-' || substr(h, 17, 4) || '-' || substr(h, 21, 12) AS price_id,
           game_id, store_id, steam_appid, price, currency, promotion_flag, collected_at
    FROM (
        SELECT d.game_id, st.store_id, s.steam_appid, s.price_final AS price, s.currency,
               s.discount_percent > 0 AS promotion_flag, s.collected_at,
               md5('price|' || d.game_id || '|' || st.store_id || '|' || strftime(s.collected_at AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M:%S')) AS h
        FROM snapshots s JOIN dim d ON d.steam_appid = s.steam_appid CROSS JOIN store st
    )
),
enriched AS (
    SELECT f.*, d.unified_name, d.genre, d.critical_tier,
           CAST(f.avg_player_count * 100 AS BIGINT) AS cents
    FROM facts f JOIN dim d ON d.game_id = f.game_id
),
rolling AS (
    SELECT *, sum(cents) OVER w AS wsum, count(cents) OVER w AS wn, CAST(count(*) OVER w AS INTEGER) AS window_rows
    FROM enriched WINDOW w AS (PARTITION BY game_id ORDER BY day ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)
),
rolled AS (
    SELECT *, CAST(CAST((2 * wsum + wn) // (2 * wn) AS DECIMAL(18, 0)) * 0.01 AS DECIMAL(12, 2)) AS rolling_avg FROM rolling
)
