SELECT DISTINCT * EXCLUDE (run_tag) FROM order_feed
