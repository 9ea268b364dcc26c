SELECT run_tag, count(*) AS element_count, count(*) - count(order_id) AS null_order_ids,
       count(*) - count(customer_id) AS null_customer_ids,
       count(*) FILTER (copies > 1) AS unexpected_count, unexpected_count = 0 AS success
FROM (SELECT *, count(order_id) OVER (PARTITION BY run_tag, order_id) AS copies FROM order_feed)
GROUP BY run_tag
