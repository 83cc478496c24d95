SELECT CAST(row_number() OVER (ORDER BY declenchee_le DESC, regle) AS INTEGER) AS position,
       regle, severite, valeur, declenchee_le, resolue_le
FROM incidents ORDER BY declenchee_le DESC, regle LIMIT 10
