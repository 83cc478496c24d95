SELECT source, motif_rejet, count(*) AS rejects, count(DISTINCT identifiant) AS titles,
       min(collecte_le) AS first_seen, max(collecte_le) AS last_seen
FROM archive WHERE motif_rejet IS NOT NULL
GROUP BY source, motif_rejet
