WITH s AS (SELECT DISTINCT * FROM shoppers),
m AS (
  SELECT master_id, interested_in_categories_12 AS cats,
         CAST(last_order_date AS DATE) AS lod,
         order_num_total_ever_online + order_num_total_ever_offline AS frequency,
         customer_value_total_ever_online + customer_value_total_ever_offline AS monetary
  FROM s),
a AS (SELECT CAST(max(lod) + INTERVAL 2 DAY AS DATE) AS as_of FROM m),
x AS (SELECT master_id, cats, CAST(datediff('day', lod, a.as_of) AS INTEGER) AS recency, frequency, monetary FROM m, a),
e AS (SELECT quantile_cont(recency, [0.2, 0.4, 0.6, 0.8]) AS re,
             quantile_cont(monetary, [0.2, 0.4, 0.6, 0.8]) AS me, count(*) AS n FROM x),
r AS (SELECT x.*, e.re, e.me, e.n, row_number() OVER (ORDER BY frequency, master_id) AS frank FROM x, e),
sc AS (
  SELECT master_id, cats, recency, frequency, monetary,
    CAST(6 - (1 + (recency > re[1])::INT + (recency > re[2])::INT + (recency > re[3])::INT + (recency > re[4])::INT) AS INTEGER) AS recency_score,
    CAST(CASE WHEN n <= 1 THEN 1 ELSE greatest(1, ceil((frank - 1) * 5.0 / (n - 1))) END AS INTEGER) AS frequency_score,
    CAST(1 + (monetary > me[1])::INT + (monetary > me[2])::INT + (monetary > me[3])::INT + (monetary > me[4])::INT AS INTEGER) AS monetary_score
  FROM r),
rfm AS (
  SELECT *, CAST(recency_score AS VARCHAR) || CAST(frequency_score AS VARCHAR) AS rf_score,
    CASE
      WHEN recency_score IN (1, 2) AND frequency_score IN (1, 2) THEN 'hibernating'
      WHEN recency_score IN (1, 2) AND frequency_score IN (3, 4) THEN 'at_Risk'
      WHEN recency_score IN (1, 2) AND frequency_score = 5 THEN 'cant_loose'
      WHEN recency_score = 3 AND frequency_score IN (1, 2) THEN 'about_to_sleep'
      WHEN recency_score = 3 AND frequency_score = 3 THEN 'need_attention'
      WHEN recency_score IN (3, 4) AND frequency_score IN (4, 5) THEN 'loyal_customers'
      WHEN recency_score = 4 AND frequency_score = 1 THEN 'promising'
      WHEN recency_score IN (4, 5) AND frequency_score IN (2, 3) THEN 'potential_loyalists'
      WHEN recency_score = 5 AND frequency_score = 1 THEN 'new_customers'
      WHEN recency_score = 5 AND frequency_score IN (4, 5) THEN 'champions'
    END AS segment
  FROM sc)
SELECT master_id FROM rfm
WHERE segment IN ('cant_loose', 'about_to_sleep', 'new_customers')
  AND coalesce(contains(lower(cats), 'erkek') OR contains(lower(cats), 'cocuk'), false)
