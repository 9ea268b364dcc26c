SELECT id, datetime_updated, run_tag,
       md5(id::VARCHAR || datetime_updated::VARCHAR) AS customer_surrogate_id
FROM customer_feed
