WITH d AS (SELECT DISTINCT * FROM ratings), s AS (SELECT movieId, count(*) AS ratings, count(DISTINCT userId) AS raters, avg(rating) AS mean_rating FROM d GROUP BY movieId)
SELECT coalesce(m.movieId, s.movieId) AS movieId, m.title, CAST(coalesce(s.ratings, 0) AS BIGINT) AS ratings,
  CAST(coalesce(s.raters, 0) AS BIGINT) AS raters, s.mean_rating
FROM movies m FULL OUTER JOIN s ON m.movieId = s.movieId
