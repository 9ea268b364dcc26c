SELECT o.run_tag, bronze_rows, count(*) AS fact_rows, count(*) - count(id) AS unkeyed_facts,
       count(*) - count(state_id) AS stateless_facts,
       count(DISTINCT (delivered_on::DATE, state_id)) AS mart_rows,
       count(*) = bronze_rows AS is_balanced
FROM (SELECT *, count(*) OVER (PARTITION BY run_tag) AS bronze_rows FROM order_feed) o
LEFT JOIN current_versions ON id = customer_id
GROUP BY o.run_tag, bronze_rows
