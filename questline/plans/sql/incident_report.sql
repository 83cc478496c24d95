, m AS (
    SELECT regle, declenchee_le, resolue_le,
           CAST(floor((epoch_us(coalesce(resolue_le, TIMESTAMPTZ '2026-03-31 00:00:00+00')) - epoch_us(declenchee_le)) / 60000000) AS BIGINT) AS minutes
    FROM incidents
)
SELECT regle, declenchee_le, minutes,
       CASE WHEN minutes < 120 THEN minutes::VARCHAR || ' min'
            ELSE (minutes // 60)::VARCHAR || ' h ' || lpad((minutes % 60)::VARCHAR, 2, '0') END AS duration_text,
       strftime(declenchee_le AT TIME ZONE 'Europe/Paris', '%H:%M') AS opened_time,
       strftime(declenchee_le AT TIME ZONE 'Europe/Paris', '%d/%m') AS opened_date,
       strftime(resolue_le AT TIME ZONE 'Europe/Paris', '%H:%M') AS closed_time,
       replace(replace(replace(regle, '&', '&amp;'), '<', '&lt;'), '>', '&gt;') AS regle_html
FROM m
