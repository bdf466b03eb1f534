WITH d AS (SELECT DISTINCT * FROM ratings)
SELECT userId, row_number() OVER (PARTITION BY userId ORDER BY timestamp, movieId, rating) AS position, movieId, rating, timestamp AS rated_at FROM d
