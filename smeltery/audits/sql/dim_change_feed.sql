WITH accepted AS (
    SELECT * EXCLUDE (change_type) FROM arrivals WHERE change_type != 'stale'
),
written AS (
    SELECT * FROM accepted
    UNION ALL BY NAME
    SELECT c.* REPLACE (false AS is_current, a.datetime_updated AS valid_to,
                        a.datetime_updated AS datetime_updated, a.run_tag AS run_tag)
    FROM current_versions c JOIN accepted a USING (id)
    WHERE c.customer_surrogate_id NOT IN (SELECT customer_surrogate_id FROM accepted)
)
SELECT * FROM (
    SELECT CASE WHEN o.id IS NULL THEN 'inserted' ELSE 'updated' END AS change,
           CASE WHEN o.id IS NOT NULL THEN concat_ws(',',
               if(o.id IS DISTINCT FROM n.id, 'id', NULL),
               if(o.first_name IS DISTINCT FROM n.first_name, 'first_name', NULL),
               if(o.last_name IS DISTINCT FROM n.last_name, 'last_name', NULL),
               if(o.state_id IS DISTINCT FROM n.state_id, 'state_id', NULL),
               if(o.datetime_created IS DISTINCT FROM n.datetime_created, 'datetime_created', NULL),
               if(o.datetime_updated IS DISTINCT FROM n.datetime_updated, 'datetime_updated', NULL),
               if(o.is_current IS DISTINCT FROM n.is_current, 'is_current', NULL),
               if(o.valid_from IS DISTINCT FROM n.valid_from, 'valid_from', NULL),
               if(o.valid_to IS DISTINCT FROM n.valid_to, 'valid_to', NULL),
               if(o.run_tag IS DISTINCT FROM n.run_tag, 'run_tag', NULL))
           END AS changed_columns,
           n.*
    FROM written n LEFT JOIN dim_customer_prior o USING (customer_surrogate_id)
)
WHERE changed_columns IS NULL OR changed_columns NOT IN ('', 'run_tag')
