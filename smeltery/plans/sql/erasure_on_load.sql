SELECT id,
       if(customer_id IS NULL, first_name, NULL) AS first_name,
       if(customer_id IS NULL, last_name, NULL) AS last_name,
       state_id, datetime_created, datetime_updated, run_tag
FROM customer_feed
LEFT JOIN (SELECT DISTINCT customer_id FROM erasure_requests) ON customer_id = id
WHERE run_tag <> ''
