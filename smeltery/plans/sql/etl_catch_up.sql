WITH runs AS (
    SELECT run_tag, caught_up, row_number() OVER (ORDER BY caught_up, run_tag) AS turn
    FROM (
        SELECT run_tag, run_tag IN (SELECT run_tag FROM refused_runs) AS caught_up
        FROM (SELECT run_tag FROM customer_feed UNION SELECT run_tag FROM order_feed))
),
loaded_orders AS (
    SELECT * FROM order_feed JOIN runs USING (run_tag)
    QUALIFY order_id IS NULL OR row_number() OVER (
        PARTITION BY run_tag, order_id
        ORDER BY delivered_on DESC, datetime_order_placed DESC, customer_id DESC) = 1
),
-- By any turn, a customer's newest feed row so far has taken over unless a stored one is later.
taken_over AS (
    SELECT b.turn, customer_id, true AS is_taken, state_id
    FROM (SELECT DISTINCT turn, customer_id FROM loaded_orders) b
    JOIN (SELECT * FROM incoming_versions JOIN runs USING (run_tag)) v
      ON v.id = customer_id AND v.turn <= b.turn
    WHERE NOT EXISTS (
        SELECT 1 FROM current_versions c
        WHERE c.id = v.id AND c.datetime_updated > v.datetime_updated)
    QUALIFY row_number() OVER (
        PARTITION BY b.turn, customer_id
        ORDER BY datetime_updated DESC, v.turn DESC, state_id DESC) = 1
)
SELECT o.run_tag, delivered_on::DATE AS deliver_date,
       if(is_taken, t.state_id, c.state_id) AS state_id, count(*) AS num_orders, caught_up,
       o.run_tag = (SELECT max(run_tag) FROM order_feed) AS in_view
FROM loaded_orders o
LEFT JOIN taken_over t USING (turn, customer_id)
LEFT JOIN current_versions c ON c.id = CASE WHEN is_taken IS NULL THEN o.customer_id END
GROUP BY 1, 2, 3, caught_up
