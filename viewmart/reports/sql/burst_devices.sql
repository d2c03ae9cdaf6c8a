WITH bursts AS (
    SELECT *, count(*) OVER (
        PARTITION BY device_id ORDER BY time_stamp RANGE BETWEEN CURRENT ROW AND 59 FOLLOWING
    ) AS burst
    FROM (
        SELECT DISTINCT device_id, _id, time_stamp FROM stored_views
        WHERE device_id IS NOT NULL AND {{usable_time}}
    )
)
SELECT device_id, max(burst) AS peak_views,
    first(time_stamp ORDER BY burst DESC, time_stamp) AS peak_start, count(*) AS views
FROM bursts GROUP BY device_id HAVING peak_views >= 10
