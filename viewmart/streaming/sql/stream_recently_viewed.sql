SELECT device_id,
    row_number() OVER (PARTITION BY device_id ORDER BY max(time_stamp) DESC, product_id)::INT
        AS rank,
    product_id, max(time_stamp) AS last_viewed
FROM ({{streamed_views}})
WHERE device_id IS NOT NULL AND product_id IS NOT NULL AND {{usable_time}}
GROUP BY device_id, product_id QUALIFY rank <= 5
