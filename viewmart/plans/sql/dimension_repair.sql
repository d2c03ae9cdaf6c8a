WITH needed AS (
    SELECT 'dim_product' AS dimension, product_id AS key_text, current_url AS attribute,
        NULL::TEXT AS os
    FROM stored_views
    QUALIFY row_number() OVER (
        PARTITION BY product_id
        ORDER BY inserted_at DESC, time_stamp DESC NULLS LAST, current_url DESC NULLS LAST
    ) = 1
    UNION SELECT 'dim_referrer', referrer_url, {{referrer_domain}}, NULL FROM stored_views
    UNION SELECT 'dim_user_agent', user_agent, {{browser_label}}, {{os_label}} FROM stored_views
    UNION SELECT 'dim_time', strftime(moment, '%Y-%m-%d %H'), strftime(moment, '%a'), NULL
    FROM (SELECT {{event_time}} AS moment FROM stored_views)
)
SELECT * FROM needed
ANTI JOIN ({{dimension_keys}}) s ON s.table_name = dimension AND s.key = key_text
WHERE key_text IS NOT NULL
