SELECT * EXCLUDE (customer_surrogate_id, etl_inserted)
FROM fct_orders_prior ANTI JOIN latest_orders USING (order_id)
UNION ALL
SELECT s.* FROM latest_orders s LEFT JOIN fct_orders_prior USING (order_id)
UNION ALL
SELECT * FROM order_feed WHERE order_id IS NULL
