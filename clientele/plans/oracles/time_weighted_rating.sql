WITH r AS (SELECT DISTINCT * FROM reviews), a AS (SELECT asin, count(*) AS reviews, avg(overall) AS mean_rating,
  avg(overall) FILTER (WHERE day_diff <= 30) AS band1_mean,
  avg(overall) FILTER (WHERE day_diff > 30 AND day_diff <= 90) AS band2_mean,
  avg(overall) FILTER (WHERE day_diff > 90 AND day_diff <= 180) AS band3_mean,
  avg(overall) FILTER (WHERE day_diff > 180) AS band4_mean FROM r GROUP BY asin)
SELECT *, (band1_mean * 28 + band2_mean * 26 + band3_mean * 24 + band4_mean * 22) / 100.0 AS weighted_rating FROM a
