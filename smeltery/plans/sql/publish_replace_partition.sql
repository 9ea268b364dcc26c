SELECT * FROM (
    SELECT * FROM order_feed
    UNION ALL
    SELECT * EXCLUDE (customer_surrogate_id, etl_inserted)
    FROM fct_orders_prior ANTI JOIN order_feed USING (run_tag))
WHERE run_tag IS DISTINCT FROM (SELECT min(run_tag) FROM fct_orders_prior)
