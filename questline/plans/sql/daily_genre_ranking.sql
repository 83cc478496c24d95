SELECT genre, day, game_id, steam_appid, avg_player_count,
       CAST(rank() OVER (PARTITION BY genre, day ORDER BY avg_player_count DESC NULLS LAST) AS INTEGER) AS rank,
       CASE WHEN sum(cents) OVER (PARTITION BY genre, day) > 0
            THEN CAST(CAST((2000 * cents + sum(cents) OVER (PARTITION BY genre, day)) // (2 * sum(cents) OVER (PARTITION BY genre, day)) AS DECIMAL(18, 0)) * 0.1 AS DECIMAL(5, 1))
       END AS share_pct
FROM enriched
