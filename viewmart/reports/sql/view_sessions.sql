WITH marked AS (
    SELECT *, time_stamp - lag(time_stamp) OVER (PARTITION BY device_id ORDER BY place) AS pause
    FROM ({{device_views}})
),
numbered AS (
    SELECT *, count(*) FILTER (pause > 1800) OVER (PARTITION BY device_id ORDER BY place) AS n
    FROM marked
)
SELECT device_id, min(time_stamp) AS session_start, max(time_stamp) AS session_end,
    count(*) AS views, count(DISTINCT product_id) AS products,
    arg_min(product_id, place) AS first_product, arg_max(product_id, place) AS last_product
FROM numbered GROUP BY device_id, n
