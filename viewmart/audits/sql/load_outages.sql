WITH loads AS (
    SELECT lag(inserted_at) OVER (ORDER BY inserted_at) AS last_load, inserted_at AS next_load,
        count(*) AS resumed_rows
    FROM stored_views GROUP BY inserted_at
)
SELECT last_load, next_load, (epoch_us(next_load) - epoch_us(last_load)) // 1000000 AS gap_seconds,
    resumed_rows
FROM loads WHERE epoch_us(next_load) - epoch_us(last_load) > 3600000000
