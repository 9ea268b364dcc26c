WITH kept AS (
    SELECT * FROM incoming_versions
    QUALIFY row_number() OVER (
        PARTITION BY id, valid_from
        ORDER BY run_tag DESC, state_id DESC, last_name DESC, first_name DESC,
                 datetime_created DESC) = 1
)
SELECT * EXCLUDE (datetime_updated, run_tag) REPLACE (
           lead(valid_from) OVER history IS NULL AS is_current,
           coalesce(lead(valid_from) OVER history, valid_to) AS valid_to)
FROM kept
WINDOW history AS (PARTITION BY id ORDER BY valid_from)
