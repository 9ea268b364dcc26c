WITH spaced AS (
    SELECT customer_id, order_id, datetime_order_placed AS placed,
           lag(placed) OVER (PARTITION BY customer_id ORDER BY placed) AS previous
    FROM order_feed
    WHERE customer_id IS NOT NULL AND placed IS NOT NULL
)
SELECT customer_id, min(placed) AS first_placed, max(placed) AS last_placed,
       count(DISTINCT order_id) AS num_orders
FROM (
    SELECT *, count(*) FILTER (placed > previous + INTERVAL 30 MINUTE)
                  OVER (PARTITION BY customer_id ORDER BY placed) AS visit_no
    FROM spaced)
GROUP BY customer_id, visit_no
