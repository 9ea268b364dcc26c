WITH known AS (
    SELECT id, valid_from AS known_time, '' AS run_tag FROM dim_customer_prior
    UNION SELECT id, valid_from, run_tag FROM incoming_versions
),
compared AS (
    SELECT *,
           (SELECT max(known_time) FROM known k WHERE k.id = f.id AND k.run_tag < f.run_tag)
               AS latest,
           EXISTS (SELECT 1 FROM known k
                   WHERE k.id = f.id AND k.run_tag < f.run_tag AND known_time = datetime_updated)
               AS is_known
    FROM customer_feed f
)
SELECT run_tag,
       CASE WHEN id IS NULL OR datetime_updated IS NULL THEN 'invalid'
            WHEN latest IS NULL THEN 'new'
            WHEN datetime_updated > latest THEN 'newer'
            WHEN datetime_updated = latest THEN 'same'
            WHEN is_known THEN 'replay'
            ELSE 'stale' END AS arrival_class,
       count(*) AS num_rows, count(DISTINCT id) AS num_customers
FROM compared
GROUP BY ALL
