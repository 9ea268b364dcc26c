SELECT *, concat_ws(',', if(id IS NULL, 'id', NULL), if(state_id IS NULL, 'state_id', NULL),
                    if(datetime_updated IS NULL, 'datetime_updated', NULL)) AS null_columns
FROM customer_feed
WHERE null_columns <> ''
