SELECT order_id, customer_id, item_id, item_name, delivered_on, datetime_order_placed, run_tag,
       min(run_tag) OVER (PARTITION BY order_id) AS first_run_tag,
       count(*) OVER (PARTITION BY order_id) AS num_rows
FROM (SELECT * FROM order_feed UNION ALL BY NAME SELECT * FROM fct_orders_prior)
WHERE order_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY order_id
    ORDER BY run_tag DESC, delivered_on DESC, datetime_order_placed DESC, customer_id DESC,
             item_id DESC, item_name DESC) = 1
