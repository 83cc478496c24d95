SELECT CAST(row_number() OVER (ORDER BY CASE WHEN severite = 'critique' THEN 0 ELSE 1 END, declenchee_le, regle) AS INTEGER) AS position,
       regle, severite, valeur, declenchee_le
FROM incidents WHERE resolue_le IS NULL
