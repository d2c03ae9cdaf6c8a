WITH marked AS (
    SELECT device_id, time_stamp, collection,
        time_stamp - lag(time_stamp) OVER (PARTITION BY device_id ORDER BY time_stamp) AS pause
    FROM ({{decoded_messages}}) WHERE device_id IS NOT NULL AND {{usable_time}}
),
numbered AS (
    SELECT *, count(*) FILTER (pause > 1800) OVER (PARTITION BY device_id ORDER BY time_stamp) AS n
    FROM marked
)
SELECT device_id, min(time_stamp) AS session_start, max(time_stamp) AS session_end,
    count(*) AS messages, bool_or(collection IS NOT DISTINCT FROM 'place_order') AS ordered
FROM numbered GROUP BY device_id, n
