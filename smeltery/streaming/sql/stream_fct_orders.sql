SELECT o.* EXCLUDE (run_tag), customer_surrogate_id, run_tag
FROM order_feed o LEFT JOIN stored_customers USING (customer_id)
