SELECT run_tag,
       CASE WHEN rank() OVER (ORDER BY run_tag DESC) <= 3 THEN 'live' ELSE 'archive' END
           AS stored_in,
       count(*) AS num_rows, count(DISTINCT order_id) AS num_orders
FROM fct_orders_prior
GROUP BY run_tag
