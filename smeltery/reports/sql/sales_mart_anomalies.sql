WITH daily AS (
    SELECT state_id, delivered_on::DATE AS day, count(*) AS orders
    FROM reported_orders WHERE delivered_on IS NOT NULL GROUP BY ALL
),
totals AS (SELECT day, sum(orders) AS orders FROM daily GROUP BY day),
covered AS (
    SELECT * FROM daily WHERE day >= (
        SELECT min(day) FROM totals
        WHERE 4 * orders >= (SELECT sum(orders * orders) / sum(orders) FROM totals))
),
days AS (
    SELECT *, least((deliver_date - (SELECT min(day) FROM covered)) // 7, 4) AS weeks
    FROM (SELECT DISTINCT state_id, day + unnest([0, 7, 14, 21, 28]) AS deliver_date FROM covered)
),
compared AS (
    SELECT days.*,
           coalesce(sum(orders) FILTER (day = deliver_date), 0)::BIGINT AS num_orders,
           coalesce(sum(orders) FILTER (day < deliver_date), 0) / weeks AS expected_orders
    FROM days JOIN covered
      ON days.state_id IS NOT DISTINCT FROM covered.state_id
     AND deliver_date - day IN (0, 7, 14, 21, 28)
    WHERE weeks > 0 AND deliver_date <= (SELECT max(day) FROM daily)
    GROUP BY days.state_id, deliver_date, weeks
)
SELECT * EXCLUDE (weeks),
       (num_orders - expected_orders) / sqrt((expected_orders + 1) * ((weeks + 1) / weeks)) AS deviation
FROM compared
WHERE abs(deviation) > 3
