-- The mart is counted afresh after every run and compared with the one before.
WITH runs AS (
    SELECT run_tag AS after_run, lead(run_tag) OVER (ORDER BY run_tag) AS next_run
    FROM (SELECT DISTINCT run_tag FROM order_feed)
),
standing AS (
    SELECT after_run, next_run, delivered_on::DATE AS deliver_date, state_id
    FROM runs JOIN order_feed ON run_tag <= after_run
    LEFT JOIN stored_customers USING (customer_id)
    WHERE order_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY after_run, order_id
        ORDER BY run_tag DESC, delivered_on DESC, datetime_order_placed DESC, customer_id DESC) = 1
)
SELECT run_tag, deliver_date, state_id,
       count(*) FILTER (is_after) - count(*) FILTER (NOT is_after) AS net_change,
       count(*) FILTER (is_after) AS num_orders
FROM (
    SELECT after_run AS run_tag, deliver_date, state_id, true AS is_after FROM standing
    UNION ALL SELECT next_run, deliver_date, state_id, false FROM standing)
WHERE run_tag IS NOT NULL
GROUP BY ALL
HAVING net_change <> 0
