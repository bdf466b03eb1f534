WITH s AS (SELECT DISTINCT * FROM shoppers)
SELECT order_channel, count(DISTINCT master_id) AS customers,
       sum(order_num_total_ever_online + order_num_total_ever_offline) AS orders,
       sum(customer_value_total_ever_online + customer_value_total_ever_offline) AS spend
FROM s GROUP BY order_channel
