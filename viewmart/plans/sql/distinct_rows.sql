SELECT DISTINCT product_id, current_url FROM ({{kept_message_views}})
WHERE product_id IS NOT NULL AND current_url IS NOT NULL
