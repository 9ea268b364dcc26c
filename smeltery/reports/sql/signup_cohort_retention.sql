WITH members AS (
    SELECT id, date_trunc('month', min(datetime_created))::DATE AS cohort_month,
           count(*) OVER (PARTITION BY cohort_month) AS cohort_size
    FROM (SELECT * FROM customer_feed UNION ALL BY NAME SELECT * FROM dim_customer_prior)
    WHERE id IS NOT NULL AND datetime_created IS NOT NULL
    GROUP BY id
)
SELECT cohort_month, date_trunc('month', datetime_order_placed)::DATE AS order_month, cohort_size,
       count(DISTINCT id) AS active_customers, active_customers / cohort_size AS retention
FROM members JOIN order_feed ON customer_id = id
WHERE order_month >= cohort_month
GROUP BY cohort_month, order_month, cohort_size
