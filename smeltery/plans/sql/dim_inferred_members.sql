WITH waiting AS (
    SELECT customer_id AS id, count(*) AS waiting_rows,
           coalesce(min(datetime_order_placed), TIMESTAMP '1970-01-01') AS valid_from
    FROM order_feed
    WHERE customer_id IS NOT NULL
    GROUP BY customer_id
)
SELECT id, md5(id::VARCHAR || valid_from::VARCHAR) AS customer_surrogate_id, true AS is_current,
       valid_from, TIMESTAMP '2099-01-01 12:00:00' AS valid_to, waiting_rows
FROM waiting ANTI JOIN customer_feed USING (id) ANTI JOIN dim_customer_prior USING (id)
