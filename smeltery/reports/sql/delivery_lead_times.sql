WITH lead_times AS (
    SELECT state_id,
           (epoch_us(delivered_on) - epoch_us(datetime_order_placed)) // 1000000 AS took
    FROM reported_orders
    WHERE delivered_on >= datetime_order_placed
),
ranked AS (
    SELECT *, 100 * count(*) OVER (PARTITION BY state_id ORDER BY took)
                  // count(*) OVER (PARTITION BY state_id) AS reached
    FROM lead_times
)
SELECT state_id, count(*) AS num_orders, avg(took) AS mean_seconds,
       min(took) FILTER (reached >= 50) AS p50_seconds,
       min(took) FILTER (reached >= 90) AS p90_seconds,
       min(took) FILTER (reached >= 99) AS p99_seconds,
       max(took) AS max_seconds
FROM ranked
GROUP BY state_id
