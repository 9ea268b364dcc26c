WITH entries AS (
    SELECT DISTINCT customer_id, datetime_order_placed::DATE AS day,
           translate(trim(item_name, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
                     'abcdefghijklmnopqrstuvwxyz') AS item
    FROM order_feed
    WHERE customer_id IS NOT NULL AND day IS NOT NULL AND item <> ''
),
counted AS (SELECT *, count(*) OVER (PARTITION BY item) AS baskets FROM entries)
SELECT a.item AS item_a, b.item AS item_b, count(*) AS num_baskets,
       count(*)::DOUBLE * (SELECT count(DISTINCT (customer_id, day)) FROM entries)
           / (a.baskets * b.baskets) AS lift
FROM counted a JOIN counted b USING (customer_id, day)
WHERE a.item < b.item
GROUP BY a.item, b.item, a.baskets, b.baskets
