SELECT master_id,
  arg_max(order_channel, last_order_date) AS order_channel,
  arg_max(last_order_channel, last_order_date) AS last_order_channel,
  arg_max(first_order_date, last_order_date) AS first_order_date,
  max(last_order_date) AS last_order_date,
  arg_max(last_order_date_online, last_order_date) AS last_order_date_online,
  arg_max(last_order_date_offline, last_order_date) AS last_order_date_offline,
  arg_max(order_num_total_ever_online, last_order_date) AS order_num_total_ever_online,
  arg_max(order_num_total_ever_offline, last_order_date) AS order_num_total_ever_offline,
  arg_max(customer_value_total_ever_offline, last_order_date) AS customer_value_total_ever_offline,
  arg_max(customer_value_total_ever_online, last_order_date) AS customer_value_total_ever_online,
  arg_max(interested_in_categories_12, last_order_date) AS interested_in_categories_12
FROM shoppers GROUP BY master_id
