WITH kept AS (
    SELECT * FROM order_feed
    QUALIFY order_id IS NULL OR row_number() OVER (
        PARTITION BY run_tag, order_id
        ORDER BY delivered_on DESC, datetime_order_placed DESC, customer_id DESC) = 1
),
reports AS (
    SELECT *, row_number() OVER (
        PARTITION BY id ORDER BY datetime_updated DESC, run_tag DESC, state_id DESC) AS age
    FROM (SELECT *, '' AS known_since FROM current_versions
          UNION ALL BY NAME SELECT *, run_tag AS known_since FROM incoming_versions)
),
states_then AS (
    SELECT k.run_tag, customer_id, first(state_id ORDER BY age) AS state_then
    FROM (SELECT DISTINCT run_tag, customer_id FROM kept) k
    JOIN reports ON id = customer_id AND known_since <= k.run_tag
    GROUP BY ALL
),
-- In the dimension, an incoming row overwrites a stored one of the same time.
states_now AS (
    SELECT id AS customer_id,
           first(state_id ORDER BY datetime_updated DESC, known_since DESC, age) AS state_now
    FROM reports GROUP BY ALL
)
SELECT run_tag, delivered_on::DATE AS deliver_date, coalesce(state_then, state_now) AS state_id,
       count(*) AS num_orders
FROM kept
LEFT JOIN states_then USING (run_tag, customer_id)
LEFT JOIN states_now USING (customer_id)
WHERE state_id IS NOT NULL
GROUP BY ALL
