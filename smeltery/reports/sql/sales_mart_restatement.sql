SELECT delivered_on::DATE AS deliver_date, state_id,
       count(*) FILTER (as_loaded) AS orders_as_loaded,
       count(*) FILTER (NOT as_loaded) AS orders_as_current,
       orders_as_current - orders_as_loaded AS difference
FROM (
    SELECT delivered_on, state_id, true AS as_loaded
    FROM fct_orders_prior LEFT JOIN dim_customer_prior USING (customer_surrogate_id)
    UNION ALL
    SELECT delivered_on, state_id, false
    FROM fct_orders_prior LEFT JOIN stored_customers USING (customer_id))
GROUP BY deliver_date, state_id
