SELECT reading_id, regle, severite, valeur, seuil, mesure_le, fires FROM evals
