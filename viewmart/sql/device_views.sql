-- Each device's distinct views, numbered in order.
SELECT *, row_number() OVER (PARTITION BY device_id ORDER BY time_stamp, product_id) AS place
FROM (
    SELECT DISTINCT device_id, time_stamp, product_id FROM stored_views
    WHERE device_id IS NOT NULL AND product_id IS NOT NULL AND {{usable_time}}
)
