WITH source AS (
    SELECT _id, count(*) AS n, min(received_at) AS first_seen FROM event_archive
    WHERE collection = 'view_product_detail' AND _id IS NOT NULL GROUP BY ALL
),
loaded AS (
    SELECT _id, count(*) AS n, min(inserted_at) AS first_seen FROM stored_views
    WHERE _id IS NOT NULL GROUP BY ALL
)
SELECT make_timestamp(epoch_us(coalesce(source.first_seen, loaded.first_seen)))::DATE AS date,
    CASE
        WHEN loaded.n IS NULL THEN 'missing'
        WHEN source.n IS NULL THEN 'unsourced'
        WHEN loaded.n = 1 THEN 'ok'
        ELSE 'repeated'
    END AS status,
    count(*) AS ids, coalesce(sum(source.n), 0)::BIGINT AS source_rows,
    coalesce(sum(loaded.n), 0)::BIGINT AS stored_rows
FROM source FULL JOIN loaded USING (_id)
GROUP BY ALL
