SELECT product_id, count(*) AS messages, min(timestamp) AS first_seen,
    first(current_url ORDER BY timestamp, partition, "offset") AS first_url
FROM ({{streamed_views}}) ANTI JOIN stored_products USING (product_id)
WHERE product_id IS NOT NULL
GROUP BY ALL
