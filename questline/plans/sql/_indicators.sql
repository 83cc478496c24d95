-- The monitored indicators at as_of = 2026-03-31 00:00 UTC.
ind_fresh AS (
    SELECT CAST(round((epoch_us(TIMESTAMPTZ '2026-03-31 00:00:00+00') - epoch_us(max(collected_at)))::DECIMAL(38, 6) / 60000000, 1) AS DECIMAL(12, 1)) AS v
    FROM stored WHERE target = 'player_count_events' AND collected_at <= TIMESTAMPTZ '2026-03-31 00:00:00+00'
),
ind_comp AS (
    SELECT CASE WHEN e > 0 THEN CAST(round(100 * c::DECIMAL(38, 6) / e, 1) AS DECIMAL(7, 1)) END AS v
    FROM (SELECT count(*) FILTER (WHERE is_active) AS e FROM game_mapping),
         (SELECT count(DISTINCT steam_appid) AS c FROM stored WHERE target = 'player_count_events'
            AND collected_at > TIMESTAMPTZ '2026-03-31 00:00:00+00' - INTERVAL 24 HOURS
            AND collected_at <= TIMESTAMPTZ '2026-03-31 00:00:00+00')
),
ind_lat AS (
    SELECT CAST(round(quantile_cont(epoch_us(ingested_at) - epoch_us(collected_at), 0.95)::DECIMAL(38, 6) / 1000000, 2) AS DECIMAL(12, 2)) AS v
    FROM stored WHERE target = 'player_count_events'
      AND collected_at > TIMESTAMPTZ '2026-03-31 00:00:00+00' - INTERVAL 24 HOURS
      AND collected_at <= TIMESTAMPTZ '2026-03-31 00:00:00+00'
),
ind_lag AS (SELECT CAST(DATE '2026-03-31' - max(day) AS INTEGER) AS v FROM facts),
ind_fail AS (
    SELECT count(*) AS v FROM ledger WHERE status = 'failed'
      AND started_at > TIMESTAMPTZ '2026-03-31 00:00:00+00' - INTERVAL 24 HOURS
      AND started_at <= TIMESTAMPTZ '2026-03-31 00:00:00+00'
),
expected_components(component, window_hours) AS (
    VALUES ('steam_producer', 24), ('kafka_to_postgres', 24), ('steam_prices', 26), ('snowpark_promotion', 26)
),
ind_silent AS (
    SELECT count(*) AS v FROM expected_components e WHERE NOT EXISTS (
        SELECT 1 FROM ledger l WHERE l.component = e.component
          AND l.started_at > TIMESTAMPTZ '2026-03-31 00:00:00+00' - e.window_hours * INTERVAL 1 HOUR
          AND l.started_at <= TIMESTAMPTZ '2026-03-31 00:00:00+00')
),
status AS (
    SELECT 'Fraicheur frequentation' AS element, v::DOUBLE AS valeur,
           CASE WHEN v IS NULL THEN 'inconnu' WHEN v > 90 THEN 'critique' WHEN v > 45 THEN 'avertissement' ELSE 'nominal' END AS etat FROM ind_fresh
    UNION ALL SELECT 'Completude de la collecte', v::DOUBLE,
           CASE WHEN v IS NULL THEN 'inconnu' WHEN v < 80 THEN 'critique' WHEN v < 100 THEN 'avertissement' ELSE 'nominal' END FROM ind_comp
    UNION ALL SELECT 'Latence du pipeline (p95)', v::DOUBLE,
           CASE WHEN v IS NULL THEN 'inconnu' WHEN v > 300 THEN 'critique' WHEN v > 60 THEN 'avertissement' ELSE 'nominal' END FROM ind_lat
    UNION ALL SELECT 'Retard de l entrepot Gold', v::DOUBLE,
           CASE WHEN v IS NULL THEN 'inconnu' WHEN v > 1 THEN 'critique' WHEN v = 1 THEN 'avertissement' ELSE 'nominal' END FROM ind_lag
    UNION ALL SELECT 'Alertes ouvertes', count(*)::DOUBLE,
           CASE WHEN count(*) FILTER (WHERE severite = 'critique') > 0 THEN 'critique'
                WHEN count(*) > 0 THEN 'avertissement' ELSE 'nominal' END
    FROM incidents WHERE resolue_le IS NULL
)
