SELECT 'closed' AS change_type, c.* EXCLUDE (run_tag) REPLACE (
           a.valid_from AS datetime_updated, false AS is_current, a.valid_from AS valid_to)
FROM current_versions c JOIN arrivals a USING (id)
WHERE c.customer_surrogate_id <> a.customer_surrogate_id AND c.datetime_updated < a.valid_from
