WITH counts AS (
    SELECT (floor(time_stamp / 900)::BIGINT - back) * 900 AS window_start, product_id,
        count(DISTINCT device_id) AS devices
    FROM (SELECT *, unnest([0, 1, 2, 3]) AS back FROM ({{streamed_views}}))
    WHERE product_id IS NOT NULL AND device_id IS NOT NULL AND {{usable_time}}
    GROUP BY ALL
)
SELECT window_start,
    row_number() OVER (PARTITION BY window_start ORDER BY devices DESC, product_id)::INT AS rank,
    product_id, devices
FROM counts QUALIFY rank <= 3
