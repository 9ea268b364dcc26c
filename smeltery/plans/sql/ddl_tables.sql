SELECT 'customer' AS table_name, 'bronze' AS layer, true AS is_partitioned,
       count(*) AS num_rows, count(DISTINCT run_tag) AS num_tags
FROM customer_feed
UNION ALL
SELECT 'orders', 'bronze', true, count(*), count(DISTINCT run_tag) FROM order_feed
UNION ALL
SELECT 'dim_customer', 'silver', false, count(*), count(DISTINCT run_tag) FROM dim_customer_prior
UNION ALL
SELECT 'fct_orders', 'silver', true, count(*), count(DISTINCT run_tag) FROM fct_orders_prior
UNION ALL
SELECT 'sales_mart', 'gold', true, 0, 0
