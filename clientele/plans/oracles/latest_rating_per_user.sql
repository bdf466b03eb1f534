SELECT userId, arg_max(movieId, (timestamp, movieId, rating)) AS movieId, arg_max(rating, (timestamp, movieId, rating)) AS rating,
  max(timestamp) AS rated_at FROM ratings GROUP BY userId
