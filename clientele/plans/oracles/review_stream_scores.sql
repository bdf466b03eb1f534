WITH r AS (SELECT DISTINCT * FROM reviews),
s AS (SELECT asin, count(*) AS reviews, avg(overall) AS mean_rating, CAST(sum(helpful_yes) AS BIGINT) AS up,
  CAST(sum(total_vote - helpful_yes) AS BIGINT) AS down FROM r GROUP BY asin),
v AS (SELECT *, CAST(up AS DOUBLE) AS u, CAST(down AS DOUBLE) AS dn FROM s)
SELECT asin, reviews, mean_rating, up, down,
  CASE WHEN u + dn = 0 THEN 0.0 ELSE (u / (u + dn) + 1.959963984540054 * 1.959963984540054 / (2 * (u + dn))
    - 1.959963984540054 * sqrt((u / (u + dn) * (1 - u / (u + dn)) + 1.959963984540054 * 1.959963984540054 / (4 * (u + dn))) / (u + dn)))
    / (1 + 1.959963984540054 * 1.959963984540054 / (u + dn)) END AS wilson_lower_bound
FROM v
