SELECT n_name AS state_id, o_orderdate::DATE AS delivery_date, count(*) AS num_orders
FROM orders
LEFT JOIN customer ON c_custkey = o_custkey
LEFT JOIN nation ON n_nationkey = c_nationkey
GROUP BY ALL
