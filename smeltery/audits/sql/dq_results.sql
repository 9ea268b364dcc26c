SELECT dataset, run_tag, rule_type, column_name, count(*) AS element_count,
       count(*) FILTER (unexpected) AS unexpected_count, NOT bool_or(unexpected) AS success
FROM (
    SELECT 'customer' AS dataset, run_tag, 'not_null' AS rule_type, 'id' AS column_name,
           id IS NULL AS unexpected
    FROM customer_feed
    UNION ALL
    SELECT 'orders', run_tag, 'unique', 'order_id',
           count(order_id) OVER (PARTITION BY run_tag, order_id) > 1
    FROM order_feed
    UNION ALL
    SELECT 'dim_customer', run_tag, 'not_null', 'id', id IS NULL FROM dim_customer_prior
    UNION ALL
    SELECT 'fct_orders', run_tag, 'unique', 'order_id',
           count(order_id) OVER (PARTITION BY run_tag, order_id) > 1
    FROM fct_orders_prior
    UNION ALL
    SELECT 'sales_mart', run_tag, 'not_null', 'state_id', state_id IS NULL FROM stored_sales)
GROUP BY ALL
