, ranked AS (
    SELECT game_id, day, CAST(rank() OVER (PARTITION BY genre, day ORDER BY avg_player_count DESC) AS INTEGER) AS genre_rank
    FROM enriched
)
SELECT f.game_id, f.steam_appid, d.unified_name, d.developer, d.genre, f.day, f.avg_player_count,
       CASE WHEN w.avg_player_count > 0
            THEN CAST(round(100 * (f.avg_player_count - w.avg_player_count)::DECIMAL(38, 8) / w.avg_player_count, 1) AS DECIMAL(20, 1)) END AS week_change_pct,
       r.genre_rank, f.avg_viewer_count, s.price_final AS price, s.currency, s.discount_percent,
       (s.collected_at AT TIME ZONE 'UTC')::DATE AS price_day
FROM facts f JOIN dim d ON d.game_id = f.game_id JOIN ranked r ON r.game_id = f.game_id AND r.day = f.day
LEFT JOIN facts w ON w.game_id = f.game_id AND w.day = f.day - 7
ASOF LEFT JOIN snapshots s ON s.steam_appid = f.steam_appid AND s.collected_at < ((f.day + 1)::TIMESTAMP AT TIME ZONE 'UTC')
