SELECT id, first_name, last_name, state_id, datetime_created, datetime_updated, run_tag
FROM all_versions
WHERE is_current
QUALIFY row_number() OVER (
    PARTITION BY id
    ORDER BY datetime_updated DESC, run_tag DESC, state_id DESC, last_name DESC, first_name DESC,
             datetime_created DESC) = 1
