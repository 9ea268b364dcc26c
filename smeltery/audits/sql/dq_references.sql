SELECT run_tag, status, count(*) AS num_rows, count(DISTINCT customer_id) AS num_customers
FROM (
    SELECT *, CASE
        WHEN customer_id IS NULL THEN 'missing'
        WHEN customer_id IN (SELECT id FROM dim_customer_prior) THEN 'known'
        WHEN customer_id IN (SELECT id FROM customer_feed WHERE run_tag <= o.run_tag) THEN 'known'
        WHEN customer_id IN (SELECT id FROM customer_feed) THEN 'later'
        ELSE 'unknown' END AS status
    FROM order_feed o)
GROUP BY ALL
