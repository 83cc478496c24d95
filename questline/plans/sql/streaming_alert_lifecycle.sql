SELECT regle, severite, valeur, seuil, declenchee_le, resolue_le FROM incidents
