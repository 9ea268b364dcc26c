SELECT * FROM customer_feed
QUALIFY id IS NULL OR datetime_updated IS NULL OR row_number() OVER (
    PARTITION BY id, datetime_updated
    ORDER BY run_tag DESC, state_id DESC, last_name DESC, first_name DESC,
             datetime_created DESC) = 1
