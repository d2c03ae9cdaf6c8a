SELECT floor(time_stamp / 3600)::BIGINT * 3600 AS hour_start, product_id,
    count(*) AS deliveries, count(DISTINCT [_id]) AS views
FROM ({{streamed_views}}) WHERE product_id IS NOT NULL AND {{usable_time}}
GROUP BY ALL
