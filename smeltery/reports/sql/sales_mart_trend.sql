WITH daily AS (
    SELECT state_id, delivered_on::DATE AS day, count(*) AS n
    FROM reported_orders
    WHERE delivered_on IS NOT NULL
    GROUP BY ALL
)
SELECT d.state_id, d.day AS deliver_date, d.n AS num_orders,
       sum(e.n) FILTER (e.day > d.day - 7)::BIGINT AS orders_7d,
       coalesce(max(e.n) FILTER (e.day = d.day - 7), 0) AS orders_week_before,
       sum(e.n)::BIGINT AS running_orders,
       d.n / sum(d.n) OVER (PARTITION BY d.day) AS day_share
FROM daily d JOIN daily e ON e.state_id IS NOT DISTINCT FROM d.state_id AND e.day <= d.day
GROUP BY d.state_id, d.day, d.n
