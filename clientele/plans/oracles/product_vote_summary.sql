WITH r AS (SELECT DISTINCT * FROM reviews), s AS (SELECT asin, count(*) AS reviews, CAST(sum(helpful_yes) AS BIGINT) AS up,
  CAST(sum(total_vote - helpful_yes) AS BIGINT) AS down FROM r GROUP BY asin)
SELECT asin, reviews, up, down, CAST(up - down AS BIGINT) AS score_pos_neg_diff,
  CASE WHEN up + down = 0 THEN 0.0 ELSE up / (up + down) END AS score_average_rating,
  CASE WHEN (CAST(up AS DOUBLE) + CAST(down AS DOUBLE)) = 0 THEN 0.0 ELSE ((CAST(up AS DOUBLE) / (CAST(up AS DOUBLE) + CAST(down AS DOUBLE))) + 1.959963984540054*1.959963984540054 / (2 * (CAST(up AS DOUBLE) + CAST(down AS DOUBLE))) - 1.959963984540054 * sqrt(((CAST(up AS DOUBLE) / (CAST(up AS DOUBLE) + CAST(down AS DOUBLE))) * (1 - (CAST(up AS DOUBLE) / (CAST(up AS DOUBLE) + CAST(down AS DOUBLE)))) + 1.959963984540054*1.959963984540054 / (4 * (CAST(up AS DOUBLE) + CAST(down AS DOUBLE)))) / (CAST(up AS DOUBLE) + CAST(down AS DOUBLE)))) / (1 + 1.959963984540054*1.959963984540054 / (CAST(up AS DOUBLE) + CAST(down AS DOUBLE))) END AS wilson_lower_bound
FROM s
