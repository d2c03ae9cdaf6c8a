-- Each stored fact's key in each dimension, as text or null.
SELECT 'dim_product' AS table_name, product_id AS key, inserted_at FROM stored_views
UNION ALL SELECT 'dim_referrer', referrer_url, inserted_at FROM stored_views
UNION ALL SELECT 'dim_user_agent', user_agent, inserted_at FROM stored_views
UNION ALL SELECT 'dim_time', strftime({{event_time}}, '%Y-%m-%d %H'), inserted_at FROM stored_views
