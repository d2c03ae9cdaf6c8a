WITH views AS ({{kept_message_views}}),
offered AS (
    SELECT 'dim_product' AS table_name, product_id AS key FROM views
    UNION SELECT 'dim_referrer', referrer_url FROM views
    UNION SELECT 'dim_user_agent', user_agent FROM views
    UNION SELECT 'dim_time', strftime({{event_time}}, '%Y-%m-%d %H') FROM views
),
counts AS (
    SELECT table_name, 'upsert' AS write_mode,
        count(s.key) AS rows_before,
        count(o.key) FILTER (s.key IS NULL) AS inserted,
        count(o.key) FILTER (s.key IS NOT NULL) AS updated
    FROM offered o FULL JOIN ({{dimension_keys}}) s USING (table_name, key)
    RIGHT JOIN ({{dimension_names}}) USING (table_name)
    GROUP BY ALL
    UNION ALL
    SELECT 'fact_views', 'append', (SELECT count(*) FROM stored_views), count(*), 0 FROM views
)
SELECT *, rows_before + inserted AS rows_after FROM counts
