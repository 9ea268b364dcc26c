SELECT state_id, delivered_on::DATE AS delivery_date, count(*) AS num_orders
FROM latest_orders JOIN arrivals ON id = customer_id
WHERE state_id IS NOT NULL
GROUP BY ALL
