WITH compared AS (
    SELECT *, (valid_from, first_name, last_name, state_id) IS DISTINCT FROM
              lag((valid_to, first_name, last_name, state_id))
                  OVER (PARTITION BY id ORDER BY valid_from, customer_surrogate_id) AS starts_span
    FROM dim_customer_prior
),
numbered AS (
    SELECT *, count(*) FILTER (starts_span)
                  OVER (PARTITION BY id ORDER BY valid_from, customer_surrogate_id) AS span_no
    FROM compared
)
SELECT customer_surrogate_id, id, first(customer_surrogate_id) OVER span AS surviving_key,
       first(valid_from) OVER span AS span_from, last(valid_to) OVER span AS span_to,
       count(*) OVER span AS span_versions
FROM numbered
WINDOW span AS (
    PARTITION BY id, span_no ORDER BY valid_from, customer_surrogate_id
    ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)
