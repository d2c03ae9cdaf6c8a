WITH views AS ({{kept_message_views}})
SELECT 'fact_views' AS table_name, count(*) AS batch_rows FROM views
UNION ALL SELECT 'dim_time', count(DISTINCT date_trunc('hour', {{event_time}})) FROM views
UNION ALL SELECT 'dim_product', count(DISTINCT product_id) FROM views
UNION ALL SELECT 'dim_referrer', count(DISTINCT referrer_url) FROM views
UNION ALL SELECT 'dim_user_agent', count(DISTINCT user_agent) FROM views
