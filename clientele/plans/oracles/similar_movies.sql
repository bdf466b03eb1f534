WITH d AS (SELECT DISTINCT * FROM ratings),
kept AS (SELECT movieId FROM d GROUP BY movieId HAVING count(*) > (SELECT count(*) FROM d) / 20000),
m AS (SELECT userId, movieId, avg(rating) AS r FROM d SEMI JOIN kept USING (movieId) GROUP BY ALL),
p AS (SELECT a.movieId, b.movieId AS similar_movieId, count(*) AS common_users, corr(a.r, b.r) AS corr
  FROM m a JOIN m b ON a.userId = b.userId AND a.movieId <> b.movieId
  GROUP BY ALL HAVING count(*) >= 20 AND var_pop(a.r) > 1e-12 AND var_pop(b.r) > 1e-12),
k AS (SELECT *, row_number() OVER (PARTITION BY movieId ORDER BY round(corr, 9) DESC, similar_movieId)::INT AS rank FROM p)
SELECT k.movieId, rank, similar_movieId, title, common_users, corr
FROM k LEFT JOIN movies t ON t.movieId = similar_movieId WHERE rank <= 5
