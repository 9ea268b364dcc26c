WITH upserts AS (
    SELECT * FROM incoming_versions
    QUALIFY row_number() OVER (
        PARTITION BY run_tag, id ORDER BY datetime_updated DESC, state_id DESC) = 1
),
-- Each version is current from its run until one that overwrites it or brings a later one.
spells AS (
    SELECT id, state_id, since, (
        SELECT min(u.run_tag) FROM upserts u
        WHERE u.id = v.id AND u.run_tag > since AND (
            u.datetime_updated > v.datetime_updated
            OR u.customer_surrogate_id = v.customer_surrogate_id)) AS ended
    FROM (SELECT *, '' AS since FROM current_versions
          UNION ALL BY NAME SELECT *, run_tag AS since FROM upserts) v
)
SELECT run_tag, delivered_on::DATE AS deliver_date, state_id, count(*) AS num_orders
FROM order_feed
LEFT JOIN spells ON id = customer_id AND since <= run_tag AND (ended IS NULL OR run_tag < ended)
GROUP BY ALL
