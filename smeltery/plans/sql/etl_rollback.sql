-- The load is worked out twice: with all runs, and as if the third-last had never been.
WITH withdrawn AS (
    SELECT run_tag FROM customer_feed UNION SELECT run_tag FROM order_feed
    ORDER BY run_tag DESC LIMIT 1 OFFSET 2
),
accepted AS (
    SELECT * FROM (SELECT *, unnest([false, true]) AS undone FROM incoming_versions) v
    WHERE NOT (undone AND run_tag IN (SELECT run_tag FROM withdrawn)) AND NOT EXISTS (
        SELECT 1 FROM current_versions c
        WHERE c.id = v.id AND c.datetime_updated > v.datetime_updated)
    QUALIFY datetime_updated = max(datetime_updated) OVER (PARTITION BY undone, id ORDER BY run_tag)
),
upserted AS (
    SELECT * FROM (
        SELECT *, unnest([false, true]) AS undone, '' AS upserted_by FROM dim_customer_prior
        UNION ALL BY NAME SELECT *, run_tag AS upserted_by FROM accepted)
    QUALIFY row_number() OVER (
        PARTITION BY undone, customer_surrogate_id ORDER BY upserted_by DESC, state_id DESC) = 1
),
dimension AS (
    SELECT u.undone, u.customer_surrogate_id, u.id, u.state_id,
           u.is_current AND count(a.id) = 0 AS is_current, u.valid_from,
           coalesce(min(a.valid_from), u.valid_to) AS valid_to
    FROM upserted u LEFT JOIN accepted a
      ON a.undone = u.undone AND a.id = CASE WHEN u.is_current THEN u.id END
     AND a.run_tag > upserted_by
    GROUP BY u.undone, u.customer_surrogate_id, u.id, u.state_id, u.is_current, u.valid_from, u.valid_to
),
taken_over AS (
    SELECT b.run_tag, customer_id, arg_max(customer_surrogate_id, datetime_updated) AS new_key
    FROM (SELECT DISTINCT run_tag, customer_id FROM order_feed) b
    JOIN accepted v ON undone AND v.id = customer_id AND v.run_tag <= b.run_tag
    GROUP BY ALL
),
facts AS (
    SELECT coalesce(new_key, c.customer_surrogate_id) AS customer_surrogate_id, count(*) AS fact_rows
    FROM (SELECT * FROM order_feed ANTI JOIN withdrawn USING (run_tag)) o
    LEFT JOIN taken_over USING (run_tag, customer_id)
    LEFT JOIN current_versions c ON c.id = CASE WHEN new_key IS NULL THEN o.customer_id END
    GROUP BY 1
)
SELECT d.* EXCLUDE (undone), was.is_current AS was_current, coalesce(fact_rows, 0) AS fact_rows
FROM dimension d
LEFT JOIN (SELECT * FROM dimension WHERE NOT undone) was USING (customer_surrogate_id)
LEFT JOIN facts USING (customer_surrogate_id)
WHERE d.undone
