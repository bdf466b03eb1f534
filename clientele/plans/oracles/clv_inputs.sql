WITH s AS (SELECT DISTINCT * FROM shoppers),
q AS (SELECT quantile_cont(order_num_total_ever_online, [0.01, 0.99]) a, quantile_cont(order_num_total_ever_offline, [0.01, 0.99]) b,
  quantile_cont(customer_value_total_ever_offline, [0.01, 0.99]) c, quantile_cont(customer_value_total_ever_online, [0.01, 0.99]) d FROM s),
u AS (SELECT round_even(a[2] + 1.5 * (a[2] - a[1]), 0) ua, round_even(b[2] + 1.5 * (b[2] - b[1]), 0) ub,
  round_even(c[2] + 1.5 * (c[2] - c[1]), 0) uc, round_even(d[2] + 1.5 * (d[2] - d[1]), 0) ud FROM q),
cap AS (SELECT master_id, first_order_date, last_order_date,
  CASE WHEN order_num_total_ever_online > ua THEN ua ELSE order_num_total_ever_online END AS order_num_total_ever_online,
  CASE WHEN order_num_total_ever_offline > ub THEN ub ELSE order_num_total_ever_offline END AS order_num_total_ever_offline,
  CASE WHEN customer_value_total_ever_offline > uc THEN uc ELSE customer_value_total_ever_offline END AS customer_value_total_ever_offline,
  CASE WHEN customer_value_total_ever_online > ud THEN ud ELSE customer_value_total_ever_online END AS customer_value_total_ever_online
  FROM s, u),
a AS (SELECT CAST(max(CAST(last_order_date AS DATE)) + INTERVAL 2 DAY AS DATE) AS as_of FROM s),
inp AS (SELECT master_id, o - 1 AS frequency,
  datediff('day', CAST(first_order_date AS DATE), CAST(last_order_date AS DATE)) / 7.0 AS recency_weekly,
  datediff('day', CAST(first_order_date AS DATE), as_of) / 7.0 AS T_weekly, v / o AS monetary_avg
  FROM (SELECT *, order_num_total_ever_online + order_num_total_ever_offline AS o,
               customer_value_total_ever_online + customer_value_total_ever_offline AS v FROM cap), a WHERE o > 1)
SELECT * FROM inp
