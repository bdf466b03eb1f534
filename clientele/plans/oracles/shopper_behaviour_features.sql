WITH s AS (SELECT DISTINCT * FROM shoppers),
a AS (SELECT CAST(max(CAST(last_order_date AS DATE)) + INTERVAL 2 DAY AS DATE) AS as_of FROM s),
b AS (
  SELECT master_id,
    CAST(datediff('day', CAST(last_order_date AS DATE), as_of) AS INTEGER) AS recency,
    CAST(datediff('day', CAST(first_order_date AS DATE), as_of) AS INTEGER) AS tenure,
    order_num_total_ever_online + order_num_total_ever_offline AS order_num_total,
    customer_value_total_ever_online + customer_value_total_ever_offline AS customer_value_total,
    order_num_total_ever_online AS onl, order_num_total_ever_offline AS offl,
    interested_in_categories_12 AS cats
  FROM s, a)
SELECT master_id, recency, tenure, order_num_total, customer_value_total,
  CASE WHEN order_num_total = 0 THEN NULL ELSE customer_value_total / order_num_total END AS avg_order_value,
  CASE WHEN tenure = 0 THEN NULL ELSE order_num_total / tenure END AS purchase_freq,
  CASE WHEN order_num_total = 0 THEN NULL ELSE onl / order_num_total END AS online_ratio,
  CASE WHEN order_num_total = 0 THEN NULL ELSE offl / order_num_total END AS offline_ratio,
  CAST(len(list_filter(list_transform(string_split(regexp_replace(trim(cats), '^\[|\]$', '', 'g'), ','), lambda x: trim(x)), lambda x: x <> '')) AS INTEGER) AS category_count
FROM b
