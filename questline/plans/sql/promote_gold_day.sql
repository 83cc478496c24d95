SELECT * FROM facts WHERE day = DATE '2026-03-30'
