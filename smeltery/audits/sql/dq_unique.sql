SELECT run_tag, order_id, count(*) AS num_rows, count(DISTINCT o) AS num_variants
FROM order_feed o
WHERE order_id IS NOT NULL
GROUP BY ALL
HAVING count(*) > 1
