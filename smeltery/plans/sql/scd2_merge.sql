WITH accepted AS (
    SELECT * FROM incoming_versions v
    WHERE NOT EXISTS (
        SELECT 1 FROM current_versions c
        WHERE c.id = v.id AND c.datetime_updated > v.datetime_updated)
    QUALIFY datetime_updated = max(datetime_updated) OVER (PARTITION BY id ORDER BY run_tag)
),
-- Every version as it was last upserted; stored ones count as upserted before the first run.
upserted AS (
    SELECT * FROM (
        SELECT *, '' AS upserted_by FROM dim_customer_prior
        UNION ALL BY NAME SELECT *, run_tag AS upserted_by FROM accepted)
    QUALIFY row_number() OVER (
        PARTITION BY customer_surrogate_id
        ORDER BY upserted_by DESC, state_id DESC, last_name DESC, first_name DESC,
                 datetime_created DESC) = 1
),
closings AS (
    SELECT u.customer_surrogate_id, min(a.run_tag) AS closed_by, min(a.valid_from) AS closed_at
    FROM upserted u JOIN accepted a USING (id)
    WHERE u.is_current AND a.run_tag > upserted_by
    GROUP BY ALL
)
SELECT u.* EXCLUDE (upserted_by) REPLACE (
           coalesce(closed_at, datetime_updated) AS datetime_updated,
           is_current AND closed_at IS NULL AS is_current,
           coalesce(closed_at, valid_to) AS valid_to,
           coalesce(closed_by, run_tag) AS run_tag)
FROM upserted u LEFT JOIN closings USING (customer_surrogate_id)
