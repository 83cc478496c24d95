SELECT genre, count(*) AS titles, (SELECT count(DISTINCT developer) FROM panel WHERE admitted) AS developers
FROM panel WHERE admitted GROUP BY genre ORDER BY titles DESC, genre NULLS LAST
