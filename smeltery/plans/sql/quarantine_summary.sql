WITH numbered AS (
    SELECT *, order_id IS NOT NULL AND row_number() OVER (
        PARTITION BY run_tag, order_id
        ORDER BY delivered_on DESC, datetime_order_placed DESC, customer_id DESC) > 1 AS is_repeat
    FROM order_feed
),
reports AS (
    SELECT *, '' AS known_since FROM current_versions
    UNION ALL BY NAME SELECT *, run_tag AS known_since FROM incoming_versions
),
buyers AS (
    SELECT b.run_tag, customer_id, state_id, true AS is_known
    FROM (SELECT DISTINCT run_tag, customer_id FROM order_feed) b
    JOIN reports r ON id = customer_id AND known_since <= b.run_tag
    QUALIFY row_number() OVER (
        PARTITION BY b.run_tag, customer_id
        ORDER BY datetime_updated DESC, r.run_tag DESC, state_id DESC) = 1
),
judged AS (
    SELECT 'customer' AS table_name, run_tag,
           CASE WHEN id IS NULL THEN 'no_id' WHEN datetime_updated IS NULL THEN 'no_time' END reason
    FROM customer_feed
    UNION ALL
    SELECT if(is_repeat, 'orders', 'fct_orders'), run_tag,
           CASE WHEN is_repeat THEN 'repeated'
                WHEN is_known IS NULL THEN 'unknown_customer'
                WHEN state_id IS NULL THEN 'no_state' END
    FROM numbered LEFT JOIN buyers USING (run_tag, customer_id)
)
SELECT *, count(*) AS num_rows FROM judged WHERE reason IS NOT NULL GROUP BY ALL
