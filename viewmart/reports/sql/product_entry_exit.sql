WITH marked AS (
    SELECT product_id,
        coalesce(time_stamp - lag(time_stamp) OVER visit > 1800, true) AS is_entry,
        coalesce(lead(time_stamp) OVER visit - time_stamp > 1800, true) AS is_exit
    FROM ({{device_views}}) WINDOW visit AS (PARTITION BY device_id ORDER BY place)
)
SELECT product_id, count(*) AS views, count(*) FILTER (is_entry) AS entries,
    count(*) FILTER (is_exit) AS exits, count(*) FILTER (is_entry AND is_exit) AS bounces,
    bounces / nullif(entries, 0) AS bounce_rate
FROM marked GROUP BY product_id
