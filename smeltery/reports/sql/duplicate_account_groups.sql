WITH RECURSIVE signed AS (
    SELECT DISTINCT id, [
        translate(trim(coalesce(part, ''), ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
                  'abcdefghijklmnopqrstuvwxyz')
        FOR part IN [first_name, last_name, state_id]] AS signature
    FROM (SELECT * FROM customer_feed UNION ALL BY NAME SELECT * FROM dim_customer_prior)
    WHERE id IS NOT NULL
),
links AS (
    SELECT DISTINCT a.id AS near, b.id AS far
    FROM signed a JOIN signed b USING (signature)
    WHERE NOT list_contains(signature, '')
),
reachable AS (
    SELECT id, id AS other FROM signed
    UNION
    SELECT id, far FROM reachable JOIN links ON near = other
)
SELECT id, min(other) AS group_id, count(DISTINCT other) AS group_size
FROM reachable
GROUP BY id
