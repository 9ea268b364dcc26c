WITH RECURSIVE landed AS (
    SELECT run_tag, row_number() OVER (ORDER BY run_tag) AS run
    FROM (
        (SELECT run_tag FROM customer_feed UNION SELECT run_tag FROM order_feed)
        EXCEPT SELECT run_tag FROM customer_feed WHERE id IS NULL
        EXCEPT SELECT run_tag FROM order_feed GROUP BY run_tag, order_id HAVING count(order_id) > 1
    )
),
newest AS (
    SELECT run, id, datetime_updated, state_id
    FROM incoming_versions JOIN landed USING (run_tag)
    QUALIFY row_number() OVER (
        PARTITION BY run, id ORDER BY datetime_updated DESC, state_id DESC) = 1
),
-- The current versions after each run. The row without an id keeps an empty dimension going.
dimension AS (
    (SELECT 0::BIGINT AS run, true AS passed, id, datetime_updated, state_id FROM current_versions
     UNION ALL SELECT 0, true, NULL, NULL, NULL)
    UNION ALL
    (WITH standing AS (
         SELECT run + 1 AS run, id, datetime_updated, state_id FROM dimension
         WHERE dimension.run < (SELECT max(run) FROM landed)
     ),
     accepted AS (
         SELECT * FROM newest n
         WHERE run IN (SELECT run FROM standing) AND NOT EXISTS (
             SELECT 1 FROM standing s WHERE s.id = n.id AND s.datetime_updated > n.datetime_updated)
     ),
     proposed AS (
         SELECT * FROM standing ANTI JOIN accepted USING (id) UNION ALL SELECT * FROM accepted
     ),
     gate AS (
         SELECT count(order_id) = count(DISTINCT order_id) AS passed
         FROM order_feed JOIN landed l USING (run_tag)
         JOIN proposed p ON p.run = l.run AND p.id = customer_id
     )
     SELECT run, passed, id, datetime_updated, state_id FROM proposed, gate WHERE passed
     UNION ALL
     SELECT run, passed, id, datetime_updated, state_id FROM standing, gate WHERE NOT passed)
)
SELECT run_tag, delivered_on::DATE AS deliver_date, state_id, count(*) AS num_orders
FROM order_feed JOIN landed l USING (run_tag)
LEFT JOIN dimension d ON d.run = l.run AND d.id = customer_id
WHERE l.run IN (SELECT run FROM dimension WHERE passed)
GROUP BY run_tag, deliver_date, state_id
QUALIFY bool_and(state_id IS NOT NULL) OVER (PARTITION BY run_tag)
