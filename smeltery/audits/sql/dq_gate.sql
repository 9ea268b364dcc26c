WITH customers AS (
    SELECT run_tag, count(*) AS n, count(id) < count(*) AS failed FROM customer_feed GROUP BY ALL
),
batches AS (
    SELECT run_tag, count(*) AS n, count(DISTINCT order_id) < count(order_id) AS failed
    FROM order_feed GROUP BY ALL
)
SELECT run_tag, coalesce(c.n, 0) AS customer_rows, coalesce(o.n, 0) AS order_rows,
       concat_ws(',', if(c.failed, 'customer', NULL), if(o.failed, 'orders', NULL))
           AS failed_datasets,
       failed_datasets = '' AS passed
FROM customers c FULL JOIN batches o USING (run_tag)
