SELECT * EXCLUDE (timestamp) FROM ({{kept_message_views}})
