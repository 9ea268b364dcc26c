WITH kept AS (
    SELECT * FROM all_versions
    QUALIFY row_number() OVER (
        PARTITION BY id, valid_from
        ORDER BY run_tag DESC, state_id DESC, last_name DESC, first_name DESC,
                 datetime_created DESC) = 1
)
SELECT md5(id::VARCHAR || valid_from::VARCHAR) AS customer_surrogate_id,
       id, first_name, last_name, state_id, datetime_created,
       lead(valid_from) OVER history IS NULL AS is_current,
       valid_from,
       coalesce(lead(valid_from) OVER history, TIMESTAMP '2099-01-01 12:00:00') AS valid_to
FROM kept
WINDOW history AS (PARTITION BY id ORDER BY valid_from)
