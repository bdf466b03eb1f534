SELECT userId, movieId, arg_max(rating, (timestamp, rating)) AS rating, max(timestamp) AS rated_at,
  count(DISTINCT (timestamp, rating)) AS ratings_seen
FROM ratings GROUP BY userId, movieId
