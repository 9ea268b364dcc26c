WITH runs AS (SELECT run_tag, max(delivered_on) AS reached FROM order_feed GROUP BY run_tag)
SELECT delivered_on::DATE AS deliver_date,
       count(*) FILTER (is_late IS NOT TRUE) AS on_time_rows, count(*) FILTER (is_late) AS late_rows
FROM (
    SELECT delivered_on, delivered_on + INTERVAL 168 HOUR < (
               SELECT max(reached) FROM runs WHERE run_tag < o.run_tag) AS is_late
    FROM order_feed o
    WHERE delivered_on IS NOT NULL)
GROUP BY ALL
