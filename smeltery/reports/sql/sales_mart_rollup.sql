SELECT ['month_state', 'month', 'state', 'total'][1 + grouping(deliver_month, state_id)] AS grain,
       deliver_month, state_id, count(*) AS num_orders, count(DISTINCT customer_id) AS num_customers
FROM (SELECT *, date_trunc('month', delivered_on)::DATE AS deliver_month FROM reported_orders)
GROUP BY CUBE (deliver_month, state_id)
HAVING count(*) > 0
