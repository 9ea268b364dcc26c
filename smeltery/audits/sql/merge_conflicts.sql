SELECT f.run_tag, c.customer_surrogate_id, c.id, count(*) AS source_rows,
       count(DISTINCT f.datetime_updated) AS distinct_times,
       max(f.datetime_updated) AS newest_update
FROM customer_feed f
JOIN current_versions c ON c.id = f.id AND f.datetime_updated > c.datetime_updated
GROUP BY ALL
HAVING count(*) > 1
