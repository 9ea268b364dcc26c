SELECT state_id, date_trunc('month', datetime_order_placed)::DATE AS order_month,
       row_number() OVER (
           PARTITION BY state_id, order_month ORDER BY count(*) DESC, item_id)::INTEGER
           AS item_rank,
       item_id, count(*) AS num_orders
FROM reported_orders
WHERE item_id IS NOT NULL AND datetime_order_placed IS NOT NULL
GROUP BY state_id, order_month, item_id
QUALIFY item_rank <= 5
