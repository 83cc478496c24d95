SELECT t.steam_appid, m.unified_name, CAST(l.lag_days AS INTEGER) AS lag_days, count(v.vv) AS pairs,
       CASE WHEN count(v.vv) >= 3 AND min(v.vv) < max(v.vv) AND min(v.pp) < max(v.pp) THEN corr(v.vv, v.pp) END AS correlation
FROM (SELECT DISTINCT steam_appid FROM daily_p INTERSECT SELECT DISTINCT steam_appid FROM daily_v) t
CROSS JOIN range(-7, 8) l(lag_days)
JOIN game_mapping m ON m.steam_appid = t.steam_appid
LEFT JOIN (
    SELECT v.steam_appid, p.day - v.day AS lag,
           CAST(round(v.total::DECIMAL(38, 6) / v.n, 2) AS DOUBLE) AS vv, CAST(round(p.total::DECIMAL(38, 6) / p.n, 2) AS DOUBLE) AS pp
    FROM daily_v v JOIN daily_p p ON p.steam_appid = v.steam_appid
) v ON v.steam_appid = t.steam_appid AND v.lag = l.lag_days
GROUP BY t.steam_appid, m.unified_name, l.lag_days
