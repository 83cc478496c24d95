SELECT 'fraicheur_frequentation' AS regle, v::DOUBLE AS valeur FROM ind_fresh
UNION ALL SELECT 'completude_collecte', v::DOUBLE FROM ind_comp
UNION ALL SELECT 'latence_pipeline', v::DOUBLE FROM ind_lat
UNION ALL SELECT 'retard_entrepot_gold', v::DOUBLE FROM ind_lag
UNION ALL SELECT 'echecs_composants', v::DOUBLE FROM ind_fail
UNION ALL SELECT 'composant_muet', v::DOUBLE FROM ind_silent
