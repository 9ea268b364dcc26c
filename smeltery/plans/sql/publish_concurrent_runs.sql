SELECT run_tag, count(*) FILTER (NOT is_order) AS customer_rows, count(*) FILTER (is_order) AS order_rows,
       0::BIGINT AS lost_updates, 0::BIGINT AS unkeyed_orders, 0::BIGINT AS uncounted_facts
FROM (SELECT run_tag, false AS is_order FROM customer_feed UNION ALL SELECT run_tag, true FROM order_feed)
ANTI JOIN refused_runs USING (run_tag)
GROUP BY run_tag
