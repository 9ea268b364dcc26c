SELECT state_id, delivered_on::DATE AS delivery_date, count(*) AS num_orders
FROM order_feed LEFT JOIN stored_customers USING (customer_id)
WHERE run_tag = (SELECT max(run_tag) FROM order_feed)
GROUP BY ALL
