-- The keys of all stored dimension rows, as text.
SELECT 'dim_product' AS table_name, product_id AS key FROM stored_products
UNION ALL SELECT 'dim_referrer', referrer_url FROM stored_referrers
UNION ALL SELECT 'dim_user_agent', user_agent FROM stored_agents
UNION ALL SELECT 'dim_time', printf('%s %02d', date::TEXT, hour) FROM stored_hours
