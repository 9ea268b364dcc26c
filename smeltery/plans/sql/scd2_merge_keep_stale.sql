WITH compared AS (
    SELECT d.*, a.valid_from AS closed_at, a.run_tag AS closed_by
    FROM (SELECT * FROM dim_customer_prior ANTI JOIN arrivals USING (customer_surrogate_id)) d
    LEFT JOIN arrivals a
        ON a.id = CASE WHEN d.is_current THEN d.id END AND d.datetime_updated < a.valid_from
)
SELECT * EXCLUDE (change_type) FROM arrivals
UNION ALL
SELECT * EXCLUDE (closed_at, closed_by) REPLACE (
           coalesce(closed_at, datetime_updated) AS datetime_updated,
           is_current AND closed_at IS NULL AS is_current,
           coalesce(closed_at, valid_to) AS valid_to,
           coalesce(closed_by, run_tag) AS run_tag)
FROM compared
