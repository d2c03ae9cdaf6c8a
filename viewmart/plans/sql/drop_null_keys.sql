SELECT * EXCLUDE (timestamp) FROM ({{kept_message_views}})
WHERE {{usable_time}} AND product_id IS NOT NULL
    AND referrer_url IS NOT NULL AND user_agent IS NOT NULL
