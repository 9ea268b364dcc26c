WITH happenings AS (
    SELECT 'customer_feed' AS feed, run_tag, datetime_updated::DATE AS day FROM customer_feed
    UNION ALL
    SELECT 'order_feed', run_tag, greatest(datetime_order_placed, delivered_on)::DATE
    FROM order_feed
),
runs AS (SELECT DISTINCT feed, run_tag FROM happenings)
SELECT feed, run_tag, runs_late, count(*) AS num_rows
FROM (
    SELECT *, CASE WHEN day IS NOT NULL THEN (
        SELECT count(*)::INTEGER FROM runs r
        WHERE r.feed = h.feed AND r.run_tag < h.run_tag AND left(r.run_tag, 10) > day::VARCHAR
    ) END AS runs_late
    FROM happenings h)
GROUP BY ALL
