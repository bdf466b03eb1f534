WITH f AS (SELECT userId, min(timestamp) AS first_seen FROM ratings GROUP BY userId)
SELECT userId, row_number() OVER (ORDER BY first_seen, userId) - 1 AS code, first_seen FROM f
