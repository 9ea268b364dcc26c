-- By any run, a customer's newest feed row so far has taken over unless a stored one is later.
WITH taken_over AS (
    SELECT b.run_tag, customer_id, arg_max(customer_surrogate_id, datetime_updated) AS new_key
    FROM (SELECT DISTINCT run_tag, customer_id FROM order_feed) b
    JOIN incoming_versions v ON v.id = customer_id AND v.run_tag <= b.run_tag
    WHERE NOT EXISTS (
        SELECT 1 FROM current_versions c
        WHERE c.id = v.id AND c.datetime_updated > v.datetime_updated)
    GROUP BY ALL
)
SELECT o.* EXCLUDE (run_tag), coalesce(new_key, c.customer_surrogate_id) AS customer_surrogate_id,
       o.run_tag
FROM order_feed o
LEFT JOIN taken_over USING (run_tag, customer_id)
LEFT JOIN current_versions c ON c.id = CASE WHEN new_key IS NULL THEN o.customer_id END
