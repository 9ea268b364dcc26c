SELECT id, count(*) AS versions, count(*) FILTER (is_current) AS current_versions,
       count(*) FILTER (valid_from > covered_to) AS num_gaps,
       count(*) FILTER (valid_from < covered_to) AS num_overlaps
FROM (
    SELECT *, max(valid_to) OVER (
        PARTITION BY id ORDER BY valid_from, customer_surrogate_id
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS covered_to
    FROM dim_customer_prior)
GROUP BY id
HAVING current_versions <> 1 OR num_gaps > 0 OR num_overlaps > 0
