WITH typed AS (
    SELECT run_tag, field_name,
           CASE WHEN type = 'VARCHAR' THEN 'string'
                WHEN type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
                ELSE lower(type) END AS json_type
    FROM line_fields
)
SELECT run_tag, field_name, json_type, count(*) AS num_lines,
       CASE WHEN field_name = 'customer_id' THEN json_type IN ('number', 'null')
            WHEN field_name IN (
                'order_id', 'item_id', 'item_name', 'delivered_on', 'datetime_order_placed')
                THEN json_type IN ('string', 'null')
            ELSE false END AS is_expected
FROM typed
GROUP BY ALL
