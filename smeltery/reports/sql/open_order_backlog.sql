WITH spans AS (
    SELECT state_id, datetime_order_placed::DATE AS placed, delivered_on::DATE AS delivered
    FROM reported_orders
    WHERE datetime_order_placed IS NOT NULL
      AND (delivered_on IS NULL OR delivered_on >= datetime_order_placed)
),
active AS (
    SELECT state_id, placed AS day FROM spans
    UNION SELECT state_id, delivered FROM spans WHERE delivered IS NOT NULL
)
SELECT a.state_id, day AS activity_date,
       count(*) FILTER (placed = day) AS num_placed,
       count(*) FILTER (delivered = day) AS num_delivered,
       count(*) FILTER (placed <= day AND (delivered IS NULL OR delivered > day)) AS open_orders
FROM active a JOIN spans s ON s.state_id IS NOT DISTINCT FROM a.state_id
GROUP BY ALL
