WITH newest AS (
    SELECT id, customer_surrogate_id FROM all_versions
    WHERE is_current
    QUALIFY row_number() OVER (
        PARTITION BY id ORDER BY datetime_updated DESC, customer_surrogate_id DESC) = 1
)
SELECT order_id, customer_id, f.run_tag,
       coalesce(d.customer_surrogate_id, n.customer_surrogate_id) AS customer_surrogate_id,
       CASE WHEN d.id IS NOT NULL THEN 'kept'
            WHEN n.id IS NOT NULL THEN 'repaired'
            ELSE 'unresolved' END AS status
FROM fct_orders_prior f
LEFT JOIN dim_customer_prior d ON d.customer_surrogate_id = f.customer_surrogate_id
LEFT JOIN newest n ON n.id = customer_id
