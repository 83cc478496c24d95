-- Monitoring rules and evaluations of the readings.
rules(regle, severite, comparaison, seuil) AS (
    VALUES ('fraicheur_frequentation', 'critique', '>', 90.0::DOUBLE),
           ('completude_collecte', 'avertissement', '<', 100.0::DOUBLE),
           ('latence_pipeline', 'avertissement', '>', 300.0::DOUBLE),
           ('retard_entrepot_gold', 'critique', '>', 1.0::DOUBLE),
           ('echecs_composants', 'critique', '>', 0.0::DOUBLE),
           ('composant_muet', 'avertissement', '>', 0.0::DOUBLE)
),
evals AS (
    SELECT m.reading_id, m.regle, r.severite, m.valeur, r.seuil, m.mesure_le,
           m.valeur IS NULL OR (r.comparaison = '>' AND m.valeur > r.seuil) OR (r.comparaison = '<' AND m.valeur < r.seuil) AS fires
    FROM metric_readings m JOIN rules r USING (regle)
),
marked AS (
    SELECT *, coalesce(lag(fires) OVER w, false) AS prev_fires
    FROM evals WINDOW w AS (PARTITION BY regle ORDER BY mesure_le, reading_id)
),
numbered AS (
    SELECT *, sum(CASE WHEN fires AND NOT prev_fires THEN 1 ELSE 0 END)
              OVER (PARTITION BY regle ORDER BY mesure_le, reading_id ROWS UNBOUNDED PRECEDING) AS n
    FROM marked
),
incidents AS (
    SELECT o.regle, o.severite, o.valeur, o.seuil, o.mesure_le AS declenchee_le, c.mesure_le AS resolue_le
    FROM (SELECT * FROM numbered WHERE fires AND NOT prev_fires) o
    LEFT JOIN (SELECT * FROM numbered WHERE NOT fires AND prev_fires) c USING (regle, n)
)
