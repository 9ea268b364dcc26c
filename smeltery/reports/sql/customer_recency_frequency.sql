WITH buyers AS (
    SELECT customer_id, count(*) AS num_orders, min(datetime_order_placed) AS first_placed,
           max(datetime_order_placed) AS last_placed
    FROM latest_orders
    WHERE customer_id IS NOT NULL AND datetime_order_placed IS NOT NULL
    GROUP BY customer_id
)
SELECT *, (max(last_placed::DATE) OVER () - last_placed::DATE)::INTEGER AS recency_days,
       (1 + 5 * (rank() OVER (ORDER BY num_orders) - 1) // count(*) OVER ())::INTEGER
           AS frequency_score,
       (1 + 5 * (rank() OVER (ORDER BY last_placed::DATE) - 1) // count(*) OVER ())::INTEGER
           AS recency_score
FROM buyers
