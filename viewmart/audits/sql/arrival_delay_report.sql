WITH delays AS (
    SELECT make_timestamp(epoch_us(received_at))::DATE AS date,
        floor(epoch_us(received_at) / 1000000)::BIGINT
            - CASE WHEN {{usable_time}} THEN time_stamp END AS delay
    FROM event_archive
)
SELECT date, count(*) AS events, count(*) - count(delay) AS untimed,
    count(*) FILTER (delay < 0) AS early, count(*) FILTER (delay > 30) AS late,
    list(delay ORDER BY delay NULLS LAST)[(50 * count(delay) + 99) // 100] AS p50_delay,
    list(delay ORDER BY delay NULLS LAST)[(99 * count(delay) + 99) // 100] AS p99_delay,
    max(delay) AS max_delay
FROM delays GROUP BY date
