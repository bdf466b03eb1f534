WITH d AS (SELECT DISTINCT * FROM ratings),
o AS (SELECT *, row_number() OVER (ORDER BY timestamp, userId, movieId, rating) <= (SELECT count(*) // 2 FROM d) AS early FROM d),
s AS (SELECT movieId, count(*) FILTER (early) AS early_ratings, count(*) FILTER (NOT early) AS late_ratings,
  avg(rating) FILTER (early) AS early_mean, avg(rating) FILTER (NOT early) AS late_mean FROM o GROUP BY movieId)
SELECT movieId, title, early_ratings, late_ratings, early_mean, late_mean, late_mean - early_mean AS drift
FROM s LEFT JOIN movies USING (movieId)
