WITH d AS (SELECT DISTINCT * FROM ratings), n AS (SELECT count(*) AS n FROM d),
cnt AS (SELECT movieId, count(*) AS ratings FROM d GROUP BY movieId),
kept AS (SELECT movieId FROM cnt, n WHERE ratings > n.n / 20000.0),
mx AS (SELECT userId, movieId, avg(rating) AS rating FROM d WHERE movieId IN (SELECT movieId FROM kept) GROUP BY userId, movieId)
SELECT cnt.movieId, m.title, cnt.ratings, cnt.ratings > n.n / 20000.0 AS kept FROM cnt CROSS JOIN n LEFT JOIN movies m USING (movieId)
