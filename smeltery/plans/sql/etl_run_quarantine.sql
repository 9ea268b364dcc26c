WITH kept AS (
    SELECT * FROM order_feed
    QUALIFY order_id IS NULL OR row_number() OVER (
        PARTITION BY run_tag, order_id
        ORDER BY delivered_on DESC, datetime_order_placed DESC, customer_id DESC) = 1
),
reports AS (
    SELECT *, '' AS known_since FROM current_versions
    UNION ALL BY NAME SELECT *, run_tag AS known_since FROM incoming_versions
),
states AS (
    SELECT k.run_tag, customer_id, state_id
    FROM (SELECT DISTINCT run_tag, customer_id FROM kept) k
    JOIN reports r ON r.id = customer_id AND known_since <= k.run_tag
    QUALIFY row_number() OVER (
        PARTITION BY k.run_tag, customer_id
        ORDER BY datetime_updated DESC, r.run_tag DESC, state_id DESC) = 1
)
SELECT run_tag, delivered_on::DATE AS deliver_date, state_id, count(*) AS num_orders
FROM kept JOIN states USING (run_tag, customer_id)
WHERE state_id IS NOT NULL
GROUP BY ALL
