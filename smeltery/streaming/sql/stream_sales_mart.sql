SELECT delivered_on::DATE AS deliver_date, state_id, count(*) AS num_orders
FROM latest_orders LEFT JOIN stored_customers USING (customer_id)
GROUP BY ALL
