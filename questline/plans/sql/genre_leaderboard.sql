, latest AS (SELECT * FROM rolled WHERE day = (SELECT max(day) FROM rolled))
SELECT genre, game_id, steam_appid, unified_name, day, avg_player_count, rolling_avg,
       CAST(rank() OVER (PARTITION BY genre ORDER BY avg_player_count DESC NULLS LAST) AS INTEGER) AS rank,
       CASE WHEN sum(cents) OVER (PARTITION BY genre) > 0
            THEN CAST(CAST((2000 * cents + sum(cents) OVER (PARTITION BY genre)) // (2 * sum(cents) OVER (PARTITION BY genre)) AS DECIMAL(18, 0)) * 0.1 AS DECIMAL(5, 1))
       END AS share_pct
FROM latest
