WITH r AS (SELECT DISTINCT * FROM reviews)
SELECT asin, avg(overall) AS mean_rating,
  avg(overall) FILTER (WHERE day_diff <= 280) AS mean_upto_280,
  avg(overall) FILTER (WHERE day_diff > 280 AND day_diff <= 430) AS mean_280_430,
  avg(overall) FILTER (WHERE day_diff > 430 AND day_diff <= 600) AS mean_430_600,
  avg(overall) FILTER (WHERE day_diff > 600) AS mean_over_600
FROM r GROUP BY asin
