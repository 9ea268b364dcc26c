WITH cells AS (
    SELECT *, count(text) OVER (PARTITION BY run_tag, column_name, text) AS copies
    FROM (SELECT COLUMNS(*)::VARCHAR FROM order_feed)
        UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(* EXCLUDE (run_tag))))
)
SELECT run_tag, column_name, count(*) AS num_rows, count(*) - count(text) AS null_count,
       count(DISTINCT text) AS distinct_count, max(copies) AS top_count,
       max(length(text)::INTEGER) FILTER (column_name IN ('order_id', 'item_id', 'item_name'))
           AS max_length
FROM cells
GROUP BY ALL
