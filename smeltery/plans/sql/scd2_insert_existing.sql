SELECT * EXCLUDE (run_tag) FROM arrivals a
WHERE EXISTS (
    SELECT 1 FROM current_versions c WHERE c.id = a.id AND c.datetime_updated < a.datetime_updated)
