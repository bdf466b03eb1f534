WITH s AS (SELECT DISTINCT * FROM shoppers),
t AS (SELECT master_id,
             customer_value_total_ever_online + customer_value_total_ever_offline AS total_spend,
             order_num_total_ever_online + order_num_total_ever_offline AS total_orders
      FROM s)
SELECT CAST(row_number() OVER (ORDER BY total_spend DESC, master_id) AS INTEGER) AS rank,
       master_id, total_spend, total_orders
FROM t ORDER BY total_spend DESC, master_id LIMIT 10
