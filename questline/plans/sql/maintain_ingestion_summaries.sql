SELECT target, date_trunc('hour', collected_at) AS hour, count(*) AS samples,
       list_sort(list(DISTINCT steam_appid)) AS titles, max(collected_at) AS last_sample,
       sum(epoch_us(ingested_at) - epoch_us(collected_at)) / 1e6 AS delay_sum_s,
       max(epoch_us(ingested_at) - epoch_us(collected_at)) / 1e6 AS delay_max_s
FROM stored GROUP BY target, hour
