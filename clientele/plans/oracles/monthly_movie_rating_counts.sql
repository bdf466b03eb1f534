WITH d AS (SELECT DISTINCT * FROM ratings)
SELECT movieId, CAST(date_trunc('month', timestamp) AS DATE) AS month_start, count(*) AS ratings, avg(rating) AS mean_rating
FROM d GROUP BY ALL
