WITH r AS (SELECT DISTINCT * FROM reviews), v AS (SELECT reviewerID, asin, unixReviewTime, helpful_yes, total_vote, CAST(helpful_yes AS DOUBLE) AS up,
  CAST(total_vote - helpful_yes AS DOUBLE) AS down FROM r)
SELECT reviewerID, asin, unixReviewTime, helpful_yes, total_vote, CAST(up - down AS BIGINT) AS score_pos_neg_diff,
  CASE WHEN up + down = 0 THEN 0.0 ELSE up / (up + down) END AS score_average_rating, CASE WHEN (up + down) = 0 THEN 0.0 ELSE ((up / (up + down)) + 1.959963984540054*1.959963984540054 / (2 * (up + down)) - 1.959963984540054 * sqrt(((up / (up + down)) * (1 - (up / (up + down))) + 1.959963984540054*1.959963984540054 / (4 * (up + down))) / (up + down))) / (1 + 1.959963984540054*1.959963984540054 / (up + down)) END AS wilson_lower_bound
FROM v
