WITH d AS (SELECT DISTINCT * FROM ratings), g AS (SELECT movieId, unnest(string_split(genres, '|')) AS genre FROM movies),
c AS (SELECT genre, count(DISTINCT movieId) AS movies FROM g GROUP BY genre),
s AS (SELECT genre, count(*) AS ratings, count(DISTINCT userId) AS raters, avg(rating) AS mean_rating FROM d JOIN g USING (movieId) GROUP BY genre)
SELECT c.genre, c.movies, CAST(coalesce(s.ratings, 0) AS BIGINT) AS ratings, CAST(coalesce(s.raters, 0) AS BIGINT) AS raters, s.mean_rating
FROM c LEFT JOIN s USING (genre)
