SELECT 'moniteur' AS section, 'moteur_alertes' AS name,
       CASE WHEN max(started_at) IS NULL
              OR floor((epoch_us(TIMESTAMPTZ '2026-03-31 00:00:00+00') - epoch_us(max(started_at))) / 60000000) > 45
            THEN 'muet' ELSE 'actif' END AS state
FROM ledger WHERE component = 'moteur_alertes' AND started_at <= TIMESTAMPTZ '2026-03-31 00:00:00+00'
UNION ALL SELECT 'statut', element, etat FROM status
UNION ALL SELECT 'alerte', regle, severite FROM incidents WHERE resolue_le IS NULL
UNION ALL SELECT 'inactif', component, 'inactif' FROM ledger GROUP BY component
    HAVING max(started_at) <= TIMESTAMPTZ '2026-03-31 00:00:00+00' - INTERVAL 26 HOURS
