WITH accepted AS (SELECT * FROM arrivals WHERE change_type <> 'stale')
SELECT * EXCLUDE (run_tag) FROM accepted
UNION ALL
SELECT 'closed', c.* EXCLUDE (run_tag) REPLACE (
           a.valid_from AS datetime_updated, false AS is_current, a.valid_from AS valid_to)
FROM current_versions c JOIN accepted a USING (id)
WHERE c.customer_surrogate_id <> a.customer_surrogate_id
