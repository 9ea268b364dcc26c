-- Terms shared by the SQL definitions. DuckDB sorts nulls last, so DESC ranks them lowest.
WITH current_versions AS (
    SELECT * FROM dim_customer_prior WHERE is_current
),
-- The feed rows that can have a key, each as an open version.
incoming_versions AS (
    SELECT md5(id::VARCHAR || datetime_updated::VARCHAR) AS customer_surrogate_id,
           id, first_name, last_name, state_id, datetime_created, datetime_updated,
           true AS is_current, datetime_updated AS valid_from,
           TIMESTAMP '2099-01-01 12:00:00' AS valid_to, run_tag
    FROM customer_feed
    WHERE id IS NOT NULL AND datetime_updated IS NOT NULL
),
all_versions AS (
    SELECT * FROM dim_customer_prior UNION ALL BY NAME SELECT * FROM incoming_versions
),
-- Each customer's newest incoming version, compared with their current ones.
arrivals AS (
    SELECT CASE WHEN stored_time IS NULL THEN 'new'
                WHEN datetime_updated > stored_time THEN 'newer'
                WHEN datetime_updated = stored_time THEN 'same'
                ELSE 'stale' END AS change_type,
           v.*
    FROM incoming_versions v
    LEFT JOIN (SELECT id, max(datetime_updated) AS stored_time FROM current_versions GROUP BY id)
        USING (id)
    QUALIFY row_number() OVER (
        PARTITION BY id
        ORDER BY datetime_updated DESC, run_tag DESC, state_id DESC, last_name DESC,
                 first_name DESC, datetime_created DESC) = 1
),
-- The runs that fail a bronze gate.
refused_runs AS (
    SELECT run_tag FROM customer_feed WHERE id IS NULL
    UNION SELECT run_tag FROM order_feed GROUP BY run_tag, order_id HAVING count(order_id) > 1
),
-- One current version per customer.
stored_customers AS (
    SELECT id AS customer_id, customer_surrogate_id, state_id
    FROM current_versions
    QUALIFY row_number() OVER (
        PARTITION BY id ORDER BY valid_from DESC, customer_surrogate_id DESC) = 1
),
latest_orders AS (
    SELECT * FROM order_feed
    WHERE order_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY order_id
        ORDER BY run_tag DESC, delivered_on DESC, datetime_order_placed DESC, customer_id DESC,
                 item_id DESC, item_name DESC) = 1
),
-- Each order with its customer's newest known state.
reported_orders AS (
    SELECT * FROM latest_orders
    LEFT JOIN (
        SELECT id AS customer_id, state_id
        FROM (SELECT * FROM customer_feed UNION ALL BY NAME SELECT * FROM current_versions)
        QUALIFY row_number() OVER (
            PARTITION BY id ORDER BY datetime_updated DESC, run_tag DESC, state_id DESC) = 1
    ) USING (customer_id)
),
stored_sales AS (
    SELECT f.run_tag, delivered_on::DATE AS deliver_date, state_id, count(*) AS num_orders
    FROM fct_orders_prior f LEFT JOIN current_versions USING (customer_surrogate_id)
    GROUP BY ALL
),
-- The top-level fields of the bucket's JSON objects; of a repeated name, the last.
line_fields AS (
    SELECT file_path, line_no, run_tag, key AS field_name, type, value ->> '$' AS text
    FROM order_bucket,
         json_each(CASE WHEN try(json_type(line_text)) = 'OBJECT' THEN line_text END)
    QUALIFY row_number() OVER (PARTITION BY file_path, line_no, key ORDER BY id DESC) = 1
),
good_lines AS (
    SELECT file_path, line_no,
           max(text) FILTER (field_name = 'order_id') AS order_id,
           max(try_cast(text AS BIGINT)) FILTER (field_name = 'customer_id') AS customer_id,
           max(text) FILTER (field_name = 'item_id') AS item_id,
           max(text) FILTER (field_name = 'item_name') AS item_name,
           max(try_cast(text AS TIMESTAMP)) FILTER (field_name = 'delivered_on') AS delivered_on,
           max(try_cast(text AS TIMESTAMP)) FILTER (field_name = 'datetime_order_placed')
               AS datetime_order_placed
    FROM order_bucket LEFT JOIN line_fields USING (file_path, line_no)
    WHERE try(json_type(line_text)) = 'OBJECT'
    GROUP BY file_path, line_no
    HAVING bool_and(CASE
        WHEN type = 'NULL' THEN true
        WHEN field_name = 'customer_id'
            THEN type IN ('BIGINT', 'UBIGINT') AND try_cast(text AS BIGINT) IS NOT NULL
        WHEN field_name IN ('order_id', 'item_id', 'item_name') THEN type = 'VARCHAR'
        WHEN field_name IN ('delivered_on', 'datetime_order_placed')
            THEN text SIMILAR TO '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):\d\d:\d\d(\.\d{1,6})?'
                 AND try_cast(text AS TIMESTAMP) IS NOT NULL
        ELSE true END)
)
