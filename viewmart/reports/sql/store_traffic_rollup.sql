WITH facts AS (SELECT * FROM ({{dated_facts}}) WHERE date IS NOT NULL),
levels AS (
    SELECT 'day' AS level, store_id AS store, date AS period_start, * FROM facts
    UNION ALL SELECT 'month', store_id, date_trunc('month', date)::DATE, * FROM facts
    UNION ALL SELECT 'store', store_id, NULL, * FROM facts
    UNION ALL SELECT 'all', NULL, NULL, * FROM facts
)
SELECT level, store AS store_id, period_start, count(*) AS views,
    count(DISTINCT device_id) AS devices, count(DISTINCT product_id) AS products,
    count(*) FILTER (email_address <> '') AS signed_in_views
FROM levels GROUP BY level, store, period_start
