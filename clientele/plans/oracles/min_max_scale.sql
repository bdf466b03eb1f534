WITH s AS (SELECT DISTINCT * FROM shoppers),
a AS (SELECT CAST(max(CAST(last_order_date AS DATE)) + INTERVAL 2 DAY AS DATE) AS as_of FROM s),
b AS (
  SELECT master_id,
    CAST(datediff('day', CAST(last_order_date AS DATE), as_of) AS DOUBLE) AS recency,
    CAST(datediff('day', CAST(first_order_date AS DATE), as_of) AS DOUBLE) AS tenure,
    order_num_total_ever_online + order_num_total_ever_offline AS order_num_total,
    customer_value_total_ever_online + customer_value_total_ever_offline AS customer_value_total
  FROM s, a),
mm AS (SELECT min(recency) r0, max(recency) r1, min(tenure) t0, max(tenure) t1,
              min(order_num_total) o0, max(order_num_total) o1,
              min(customer_value_total) c0, max(customer_value_total) c1 FROM b)
SELECT master_id,
  CASE WHEN r1 = r0 THEN 0.0 ELSE (recency - r0) / (r1 - r0) END AS recency,
  CASE WHEN t1 = t0 THEN 0.0 ELSE (tenure - t0) / (t1 - t0) END AS tenure,
  CASE WHEN o1 = o0 THEN 0.0 ELSE (order_num_total - o0) / (o1 - o0) END AS order_num_total,
  CASE WHEN c1 = c0 THEN 0.0 ELSE (customer_value_total - c0) / (c1 - c0) END AS customer_value_total
FROM b, mm
