WITH events AS MATERIALIZED (SELECT * FROM ({{decoded_messages}}) WHERE {{usable_time}})
SELECT DISTINCT device_id, product_id, v.time_stamp AS view_time, c.time_stamp AS cart_time,
    c.time_stamp - v.time_stamp AS seconds_to_cart
FROM events v JOIN events c USING (device_id, product_id)
WHERE v.collection = 'view_product_detail' AND c.collection = 'add_to_cart'
    AND c.time_stamp - v.time_stamp BETWEEN 0 AND 1800
