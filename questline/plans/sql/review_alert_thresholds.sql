, seen AS (
    SELECT r.regle, r.comparaison, r.seuil AS present, m.reading_id, m.mesure_le, m.valeur,
           lead(m.mesure_le, 1, TIMESTAMPTZ '2026-03-31 00:00:00+00') OVER (PARTITION BY r.regle ORDER BY m.mesure_le, m.reading_id) AS until,
           row_number() OVER (PARTITION BY r.regle ORDER BY m.mesure_le, m.reading_id) AS nth
    FROM rules r JOIN metric_readings m ON m.regle = r.regle WHERE m.mesure_le <= TIMESTAMPTZ '2026-03-31 00:00:00+00'
),
candidates AS (
    SELECT regle, seuil FROM rules UNION SELECT regle, valeur FROM seen WHERE valeur IS NOT NULL AND NOT isnan(valeur)
),
replayed AS (
    SELECT c.regle, c.seuil, s.nth, s.mesure_le, s.until,
           s.valeur IS NULL OR CASE WHEN s.comparaison = '>' THEN s.valeur > c.seuil ELSE s.valeur < c.seuil END AS fires
    FROM candidates c JOIN seen s ON s.regle = c.regle
),
opened AS (
    SELECT *, fires AND NOT lag(fires, 1, false) OVER (PARTITION BY regle, seuil ORDER BY nth) AS opens FROM replayed
)
SELECT c.regle, c.seuil, c.seuil = r.seuil AS is_current, count(*) FILTER (o.fires) AS firing, count(*) FILTER (o.opens) AS incidents,
       coalesce(sum(epoch_us(o.until) - epoch_us(o.mesure_le)) FILTER (o.fires), 0) / 6e7 AS minutes_open, coalesce(max_by(o.fires, o.nth), false) AS open_at_end
FROM candidates c JOIN rules r ON r.regle = c.regle LEFT JOIN opened o ON o.regle = c.regle AND o.seuil = c.seuil
GROUP BY c.regle, c.seuil, r.seuil
