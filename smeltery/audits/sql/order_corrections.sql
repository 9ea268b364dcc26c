WITH per_run AS (
    SELECT *, dense_rank() OVER (PARTITION BY order_id ORDER BY run_tag) AS sighting
    FROM order_feed
    WHERE order_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY order_id, run_tag
        ORDER BY delivered_on DESC, datetime_order_placed DESC, customer_id DESC, item_id DESC,
                 item_name DESC) = 1
)
SELECT n.run_tag,
       CASE WHEN o.order_id IS NULL THEN 'first_seen'
            WHEN o.customer_id IS DISTINCT FROM n.customer_id THEN 'customer_changed'
            WHEN o.delivered_on IS NOT NULL AND n.delivered_on IS NULL THEN 'delivery_withdrawn'
            WHEN o.delivered_on IS NULL AND n.delivered_on IS NOT NULL THEN 'delivered'
            WHEN o.delivered_on IS DISTINCT FROM n.delivered_on
              OR o.datetime_order_placed IS DISTINCT FROM n.datetime_order_placed
              OR o.item_id IS DISTINCT FROM n.item_id
              OR o.item_name IS DISTINCT FROM n.item_name THEN 'details_changed'
            ELSE 'unchanged' END AS change,
       count(*) AS num_orders
FROM per_run n LEFT JOIN per_run o ON o.order_id = n.order_id AND o.sighting = n.sighting - 1
GROUP BY ALL
