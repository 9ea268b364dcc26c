WITH accepted AS (SELECT * FROM arrivals WHERE change_type <> 'stale'),
dimension AS (
    SELECT id, is_current AND id NOT IN (SELECT id FROM accepted) AS is_current
    FROM dim_customer_prior ANTI JOIN accepted USING (customer_surrogate_id)
    UNION ALL SELECT id, true FROM accepted
),
published AS (
    SELECT id, 'customer' AS kind FROM customer_feed
    UNION ALL SELECT customer_id, 'order' FROM order_feed
    UNION ALL SELECT id, 'version' FROM dimension
    UNION ALL SELECT id, 'current' FROM dimension WHERE is_current
    UNION ALL SELECT customer_id, 'fact'
              FROM order_feed LEFT JOIN dimension ON id = customer_id AND is_current
)
SELECT id,
       count(*) FILTER (kind = 'customer') AS customer_rows,
       count(*) FILTER (kind = 'order') AS order_rows,
       count(*) FILTER (kind = 'version') AS versions,
       count(*) FILTER (kind = 'current') AS current_versions,
       count(*) FILTER (kind = 'fact') AS fact_rows
FROM published
GROUP BY id
