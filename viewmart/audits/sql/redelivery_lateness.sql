WITH repeats AS (
    SELECT second - min(second) OVER (PARTITION BY _id) AS lateness
    FROM (SELECT *, floor(epoch_us(received_at) / 1000000) AS second FROM event_archive)
    WHERE collection = 'view_product_detail' AND _id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY _id ORDER BY second) > 1
)
SELECT lateness_seconds, count(*) FILTER (lateness <= lateness_seconds) AS caught,
    count(*) FILTER (lateness > lateness_seconds) AS missed
FROM (
    SELECT lateness,
        unnest([30, 300, 3600, 21600, 86400, 172800, 259200, 432000, 604800]) AS lateness_seconds
    FROM repeats
)
GROUP BY ALL
