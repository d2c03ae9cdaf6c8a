WITH views AS ({{device_views}}),
links AS (
    SELECT a.product_id, b.product_id AS other_product_id, count(DISTINCT a.device_id) AS devices
    FROM (SELECT *, place + unnest([-3, -2, -1, 1, 2, 3]) AS near FROM views) a
    JOIN views b ON b.device_id = a.device_id AND b.place = a.near
    WHERE abs(a.time_stamp - b.time_stamp) <= 1800 AND a.product_id <> b.product_id
    GROUP BY ALL
)
SELECT product_id,
    row_number() OVER (PARTITION BY product_id ORDER BY devices DESC, other_product_id)::INT
        AS rank,
    other_product_id, devices
FROM links QUALIFY rank <= 10
