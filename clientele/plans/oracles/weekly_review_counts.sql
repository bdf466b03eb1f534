WITH r AS (SELECT DISTINCT * FROM reviews)
SELECT asin, CAST(date_trunc('week', CAST(to_timestamp(unixReviewTime) AT TIME ZONE 'UTC' AS DATE)) AS DATE) AS week_start,
  count(*) AS reviews, avg(overall) AS mean_rating
FROM r GROUP BY ALL
