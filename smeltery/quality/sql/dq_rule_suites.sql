WITH texts AS (
    SELECT 'customer_feed' AS dataset, * FROM (SELECT COLUMNS(*)::VARCHAR FROM customer_feed)
        UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'order_feed', * FROM (SELECT COLUMNS(*)::VARCHAR FROM order_feed)
        UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'dim_customer_prior', * FROM (SELECT COLUMNS(*)::VARCHAR FROM dim_customer_prior)
        UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'fct_orders_prior', * FROM (SELECT COLUMNS(*)::VARCHAR FROM fct_orders_prior)
        UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(*)))
),
-- Every column also gets a count of zero, so that an empty table's rules are still valid.
counts AS (
    SELECT dataset, column_name, text, count(*) AS n FROM texts GROUP BY ALL
    UNION ALL
    SELECT table_name, column_name, NULL, 0 FROM information_schema.columns
    WHERE table_name IN ('customer_feed', 'order_feed', 'dim_customer_prior', 'fct_orders_prior')
),
results AS (
    SELECT dataset, column_name, rule_type, sum(n)::BIGINT AS element_count,
           sum(CASE WHEN rule_type = 'not_null' AND text IS NULL THEN n
                    WHEN rule_type = 'unique' AND text IS NOT NULL AND n > 1 THEN n
                    ELSE 0 END)::BIGINT AS unexpected_count
    FROM counts, (VALUES ('not_null'), ('unique')) types(rule_type)
    GROUP BY ALL
)
SELECT rule_id, dataset, rule_type, column_name, element_count, unexpected_count,
       CASE WHEN unexpected_count = 0 THEN 'passed'
            WHEN unexpected_count > 0 THEN 'failed'
            ELSE 'invalid' END AS status
FROM quality_rules LEFT JOIN results USING (dataset, rule_type, column_name)
