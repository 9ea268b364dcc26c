SELECT o.* EXCLUDE (run_tag), customer_surrogate_id, o.run_tag
FROM order_feed o LEFT JOIN current_versions ON id = customer_id
