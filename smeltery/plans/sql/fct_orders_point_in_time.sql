WITH starts AS (
    SELECT id, valid_from, state_id FROM all_versions
    QUALIFY row_number() OVER (PARTITION BY id, valid_from ORDER BY run_tag DESC, state_id DESC) = 1
)
SELECT order_id, customer_id, datetime_order_placed, run_tag, valid_from, state_id
FROM order_feed ASOF LEFT JOIN starts ON customer_id = id AND datetime_order_placed >= valid_from
