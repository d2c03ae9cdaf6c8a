WITH parsed AS (
    SELECT store_id, try_strptime(local_time, '%Y-%m-%d %H:%M:%S') AS clock,
        CASE WHEN strftime(clock, '%Y-%m-%d %H:%M:%S') = local_time AND year(clock) >= 1
            THEN hour(clock)::INT END AS local_hour
    FROM stored_views
)
SELECT store_id, local_hour, count(*) AS views,
    count(*) / sum(count(*)) OVER (PARTITION BY store_id) AS share
FROM parsed GROUP BY store_id, local_hour
