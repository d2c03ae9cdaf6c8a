WITH events AS MATERIALIZED ({{device_events}}),
carts AS (
    SELECT DISTINCT device_id, product_id, time_stamp,
        NOT EXISTS (
            SELECT 1 FROM events o
            WHERE o.collection = 'place_order' AND o.device_id = c.device_id
                AND o.time_stamp - c.time_stamp BETWEEN 0 AND 86400
        ) AS is_abandoned
    FROM events c WHERE collection = 'add_to_cart' AND product_id IS NOT NULL
)
SELECT product_id, count(*) AS carts, count(*) FILTER (is_abandoned) AS abandoned,
    avg(is_abandoned::INT) AS abandon_rate
FROM carts GROUP BY ALL
