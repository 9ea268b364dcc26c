WITH parts AS (
    SELECT page_id,
        translate(
            regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
            'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'
        ) AS host,
        regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
), sites(site_verdict, site, prefix) AS (
    VALUES ('allow', 'org', '/'), ('block', 'example.org', '/es/'), ('block', 'example.org', '/en/1'),
        ('allow', 'com', '/fr/'), ('block', 'com', '/de/')
), ruled AS (
    SELECT page_id, host, path, site || prefix AS rule, site_verdict,
        CASE WHEN site IS NOT NULL THEN NULL
            WHEN path LIKE '%/wp-admin/%' THEN 'site administration'
            WHEN host LIKE '%-pills.%' THEN 'pharmacy spam'
            WHEN host LIKE '%casino%' OR host LIKE '%-bets.%' THEN 'gambling'
            WHEN '.' || host LIKE '%.adult-%' THEN 'adult'
            WHEN '.' || host LIKE '%.spam-%' THEN 'link spam'
            WHEN host LIKE '%porn%' THEN 'adult'
            WHEN '.' || host LIKE '%.ads-%' THEN 'advertising'
            WHEN path LIKE '%.exe' THEN 'program download'
            WHEN '.' || host LIKE '%.xxx' THEN 'adult'
        END AS category
    FROM parts LEFT JOIN sites ON ends_with('.' || host, '.' || site) AND starts_with(path, prefix)
    QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(site || prefix) DESC) = 1
)
SELECT page_id, host, path, rule,
    coalesce(site_verdict, if(category IS NULL, 'allow', 'block')) AS verdict, category
FROM ruled
