SELECT 'ouverture' AS kind, regle, severite, declenchee_le, resolue_le
FROM incidents WHERE resolue_le IS NULL AND severite = 'critique'
