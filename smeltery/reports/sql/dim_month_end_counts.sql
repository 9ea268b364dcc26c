WITH months AS (
    SELECT DISTINCT date_trunc('month', valid_from)::DATE AS month_start,
           month_start + INTERVAL 1 MONTH AS month_end
    FROM dim_customer_prior
)
SELECT month_start, state_id, count(DISTINCT id) AS num_customers
FROM months JOIN dim_customer_prior ON valid_from < month_end AND valid_to >= month_end
GROUP BY ALL
