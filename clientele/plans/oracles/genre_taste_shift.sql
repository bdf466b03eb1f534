WITH g AS (SELECT DISTINCT movieId, unnest(string_split(genres, '|')) AS genre FROM movies),
active AS (SELECT DISTINCT userId, year(timestamp) AS y FROM ratings),
pairs AS (SELECT userId, y, lag(y) OVER (PARTITION BY userId ORDER BY y) AS prev FROM active),
c AS (SELECT userId, year(timestamp) AS y, genre, count(DISTINCT movieId) AS n FROM ratings JOIN g USING (movieId)
  WHERE genre NOT IN ('', '(no genres listed)') GROUP BY ALL),
k AS (SELECT p.userId, p.y, p.prev, c.genre FROM pairs p JOIN c ON c.userId = p.userId AND c.y = p.y
  UNION SELECT p.userId, p.y, p.prev, c.genre FROM pairs p JOIN c ON c.userId = p.userId AND c.y = p.prev)
SELECT k.userId, k.y::INT AS year, k.genre, coalesce(a.n, 0) AS movies,
  CASE WHEN k.prev IS NOT NULL THEN coalesce(a.n, 0) - coalesce(b.n, 0) END AS change
FROM k LEFT JOIN c a ON a.userId = k.userId AND a.y = k.y AND a.genre = k.genre
LEFT JOIN c b ON b.userId = k.userId AND b.y = k.prev AND b.genre = k.genre
