WITH runs AS (
    SELECT run_tag, count(*) AS num_rows, avg((delivered_on IS NULL)::INTEGER) AS undelivered_share,
           count(*) / lag(count(*)) OVER (ORDER BY run_tag) AS row_ratio,
           lead(run_tag) OVER (ORDER BY run_tag) AS next_run
    FROM order_feed
    GROUP BY run_tag
),
shares AS (
    SELECT run_tag, next_run, item_name, count(*) / any_value(num_rows) AS share
    FROM order_feed JOIN runs USING (run_tag)
    GROUP BY ALL
),
shifts AS (
    SELECT run_tag, abs(sum(share)) AS shift
    FROM (SELECT run_tag, item_name, share FROM shares
          UNION ALL SELECT next_run, item_name, -share FROM shares)
    GROUP BY run_tag, item_name
)
SELECT run_tag, num_rows, undelivered_share, row_ratio,
       sum(shift) FILTER (row_ratio IS NOT NULL) / 2 AS item_distance
FROM runs JOIN shifts USING (run_tag)
GROUP BY ALL
