SELECT DISTINCT customer_id, order_id, datetime_created, datetime_order_placed
FROM order_feed JOIN (SELECT DISTINCT id, datetime_created FROM customer_feed) ON id = customer_id
WHERE order_id IS NOT NULL
  AND datetime_order_placed >= datetime_created
  AND datetime_order_placed < datetime_created + INTERVAL 168 HOUR
