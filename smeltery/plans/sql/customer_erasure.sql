WITH requests AS (
    SELECT customer_id, min(requested_at) AS requested_at FROM erasure_requests GROUP BY customer_id
),
stored AS (
    SELECT 'dim_customer' AS table_name, *, (
        SELECT count(*) FROM fct_orders_prior f
        WHERE f.customer_surrogate_id = d.customer_surrogate_id) AS fact_rows
    FROM dim_customer_prior d
    UNION ALL BY NAME SELECT 'customer' AS table_name, * FROM customer_feed
)
SELECT table_name, customer_surrogate_id, id,
       if(customer_id IS NULL, first_name, NULL) AS first_name,
       if(customer_id IS NULL, last_name, NULL) AS last_name,
       state_id, datetime_created, datetime_updated, is_current, valid_from, valid_to, run_tag,
       customer_id IS NOT NULL AS is_erased, requested_at, fact_rows
FROM stored LEFT JOIN requests ON customer_id = id
