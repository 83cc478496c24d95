SELECT reponse_id, source, identifiant, collecte_le, statut_http, motif_rejet IS NULL AS exploitable,
       motif_rejet, charge, archivee_le
FROM archive
