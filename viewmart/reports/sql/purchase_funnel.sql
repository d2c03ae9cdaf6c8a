WITH journeys AS (
    SELECT store_id, {{event_time}}::DATE AS date, device_id,
        min(time_stamp) FILTER (collection = 'view_product_detail') AS viewed_at,
        list(time_stamp) FILTER (collection = 'add_to_cart') AS carts,
        list(time_stamp) FILTER (collection = 'begin_checkout') AS checkouts,
        list(time_stamp) FILTER (collection = 'place_order') AS orders
    FROM ({{device_events}}) GROUP BY ALL
),
carts AS (SELECT *, list_min([t FOR t IN carts IF t >= viewed_at]) AS carted_at FROM journeys),
checkouts AS (SELECT *, list_min([t FOR t IN checkouts IF t >= carted_at]) AS paying_at FROM carts)
SELECT store_id, date, count(*) AS viewed, count(carted_at) AS carted,
    count(paying_at) AS checked_out, count(*) FILTER (list_max(orders) >= paying_at) AS ordered
FROM checkouts WHERE viewed_at IS NOT NULL GROUP BY ALL
